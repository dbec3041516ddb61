-- uses: line_defects
UNPIVOT (
    SELECT (SELECT count(*) - count(customer_id) FROM shop_customers) AS r1_customers,
           (SELECT count(*) - count(order_id || customer_id) FROM shop_orders) AS r1_orders,
           without_key AS r1_lines,
           (SELECT count(*) FROM (SELECT 1 FROM shop_customers GROUP BY customer_id HAVING count(*) > 1))
               AS r2_customers,
           (SELECT count(*) FROM (SELECT 1 FROM shop_products GROUP BY product_id HAVING count(*) > 1)) AS r2_products,
           without_order AS r3_orders,
           without_product AS r3_products,
           mispriced AS r4_money,
           (SELECT count(*) FROM shop_orders
            WHERE delivery_status NOT IN ('IN TRANSIT', 'DELIVERED', 'DELAYED', 'RETURNED')) AS r5_status,
           out_of_range AS r6_ranges,
           (SELECT count(*) FROM shop_orders WHERE order_date NOT BETWEEN '2024-03-31' AND '2026-03-31') AS r7_dates
    FROM line_defects
) ON COLUMNS(*) INTO NAME check_name VALUE violations
