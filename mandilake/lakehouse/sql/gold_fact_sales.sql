-- uses: ordered_lines
SELECT order_item_id, order_id, order_date, date_trunc('month', order_date)::DATE AS order_month, ship_to_city,
       payment_method, device, delivery_status, product_id, category, subcategory, brand, seller_id, quantity,
       unit_price, discount_pct, final_price,
       CASE WHEN discount_pct < 10 THEN '0-10' WHEN discount_pct < 30 THEN '10-30'
            WHEN discount_pct < 50 THEN '30-50' ELSE '50-70' END AS discount_band,
       round(final_price - unit_price::DECIMAL(20,2) * quantity * 0.65, 2)::DECIMAL(20,2) AS estimated_line_margin
FROM ordered_lines JOIN shop_products USING (product_id)
