WITH nested AS (
    SELECT order_id, sum(final_price) AS total,
           list(struct_pack(order_item_id, product_id, seller_id, quantity, unit_price, discount_pct, final_price,
                            seller_rating_at_sale) ORDER BY order_item_id) AS order_lines
    FROM shop_order_items GROUP BY order_id
)
SELECT shop_orders.* EXCLUDE (created_at, updated_at), coalesce(order_lines, []) AS order_lines,
       coalesce(total, 0)::DECIMAL(20,2) AS total
FROM shop_orders LEFT JOIN nested USING (order_id)
