-- uses: requested_lines
SELECT DISTINCT request_id, reason IS NULL AS valid, reason
FROM (
    SELECT request_id, CASE
        WHEN (customer_id IS NOT NULL AND ship_to_city IS NOT NULL AND shipping_time_days BETWEEN 1 AND 6
              AND payment_method IN ('UPI', 'Credit Card', 'Debit Card', 'Cash on Delivery')
              AND device IN ('Mobile App', 'Web', 'Tablet')) IS NOT TRUE THEN 'bad_header'
        WHEN coalesce(len(order_lines), 0) = 0 THEN 'no_lines'
        WHEN request_id IN (
            SELECT request_id FROM requested_lines
            WHERE product_id IS NULL OR seller_id IS NULL OR unit_price IS NULL
               OR unit_price <= 0 OR quantity < 1 OR discount_pct NOT BETWEEN 0 AND 70) THEN 'bad_line'
        WHEN customer_id NOT IN (SELECT customer_id FROM shop_customers) THEN 'unknown_customer'
        WHEN request_id IN (
            SELECT request_id FROM requested_lines ANTI JOIN shop_products USING (product_id)) THEN 'unknown_product'
        WHEN request_id IN (
            SELECT request_id FROM requested_lines ANTI JOIN shop_sellers USING (seller_id)) THEN 'unknown_seller'
    END AS reason
    FROM order_requests WHERE kind = 'create'
)
