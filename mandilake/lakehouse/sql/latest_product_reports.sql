-- The purchase that describes each product.
-- uses: valid_purchases
SELECT product_id, category, subcategory, brand, price AS current_price, rating AS product_rating, review_count,
       purchase_date AS as_of, landed_on, min(landed_on) OVER (PARTITION BY product_id) AS first_landed_on
FROM valid_purchases
QUALIFY row_number() OVER (
    PARTITION BY product_id
    ORDER BY purchase_date DESC, landed_on DESC, price DESC, rating DESC NULLS LAST, review_count DESC NULLS LAST,
             category DESC, subcategory DESC NULLS LAST, brand DESC NULLS LAST) = 1
