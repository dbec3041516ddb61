-- uses: valid_purchases
SELECT seller_id, seller_rating AS current_rating
FROM valid_purchases
QUALIFY row_number() OVER (
    PARTITION BY seller_id ORDER BY purchase_date DESC, landed_on DESC, seller_rating DESC NULLS LAST) = 1
