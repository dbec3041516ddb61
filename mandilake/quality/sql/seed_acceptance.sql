-- uses: line_defects, shop_dq_checks
SELECT check_name, measured::DECIMAL(20,2) AS measured, expected::DECIMAL(20,2) AS expected,
       abs(measured - expected) <= CASE check_name WHEN 'revenue' THEN 1000 ELSE 0 END AS passed
FROM (
    SELECT 'raw_purchases' AS check_name, count(*) AS measured, 1000000 AS expected FROM raw_purchases
    UNION ALL SELECT 'shop_orders', count(*), 1000000 FROM shop_orders
    UNION ALL SELECT 'shop_customers', count(*), 603815 FROM shop_customers
    UNION ALL SELECT 'shop_sellers', count(*), 9000 FROM shop_sellers
    UNION ALL SELECT 'shop_products', count(*), 89999 FROM shop_products
    UNION ALL SELECT 'orphan_order', without_order, 0 FROM line_defects
    UNION ALL SELECT 'orphan_product', without_product, 0 FROM line_defects
    UNION ALL SELECT 'orphan_seller', count(*), 0 FROM shop_order_items ANTI JOIN shop_sellers USING (seller_id)
    UNION ALL SELECT 'null_keys', sum(violations)::BIGINT + (SELECT count(*) - count(seller_id) FROM shop_sellers), 0
              FROM shop_dq_checks WHERE check_name LIKE 'r1%'
    UNION ALL SELECT 'money', mispriced, 0 FROM line_defects
    UNION ALL SELECT 'revenue', coalesce(sum(final_price), 0), 9938876985 FROM shop_order_items
)
