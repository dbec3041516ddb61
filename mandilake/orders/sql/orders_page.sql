SELECT order_id, list_position, customer_id, order_date, ship_to_city, count(order_item_id) AS lines,
       coalesce(sum(final_price), 0)::DECIMAL(20,2) AS total
FROM (
    SELECT *, (row_number() OVER (ORDER BY order_id DESC))::INT AS list_position
    FROM shop_orders WHERE delivery_status = 'IN TRANSIT'
) LEFT JOIN shop_order_items USING (order_id)
WHERE list_position BETWEEN 21 AND 40
GROUP BY ALL
