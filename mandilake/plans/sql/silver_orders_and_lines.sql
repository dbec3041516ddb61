-- uses: valid_purchases
SELECT row_number() OVER (
           ORDER BY purchase_date, user_id, product_id, category, subcategory NULLS FIRST, brand NULLS FIRST, price,
                    discount, final_price, rating NULLS FIRST, review_count NULLS FIRST, stock, seller_id,
                    seller_rating NULLS FIRST, shipping_time_days NULLS FIRST, location NULLS FIRST, device,
                    payment_method, delivery_status) AS order_id,
       user_id AS customer_id, purchase_date AS order_date, location AS ship_to_city, payment_method, device,
       delivery_status, shipping_time_days, product_id, seller_id, 1 AS quantity, price AS unit_price,
       discount AS discount_pct, final_price, seller_rating AS seller_rating_at_sale
FROM valid_purchases
