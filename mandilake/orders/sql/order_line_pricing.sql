-- uses: requested_lines, order_request_validation
SELECT request_id, line_no, coalesce(order_date, received_at::DATE) AS order_date, product_id, seller_id,
       coalesce(quantity, 1) AS quantity, unit_price, coalesce(discount_pct, 0)::DECIMAL(4,2) AS discount_pct,
       round(unit_price::DECIMAL(20,2) * coalesce(quantity, 1) * (100 - coalesce(discount_pct, 0)) * 0.01, 2)
           ::DECIMAL(20,2) AS final_price,
       current_rating AS seller_rating_at_sale
FROM requested_lines JOIN order_request_validation USING (request_id) JOIN shop_sellers USING (seller_id)
WHERE valid
