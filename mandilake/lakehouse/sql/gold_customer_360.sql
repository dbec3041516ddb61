SELECT customer_id, home_city, first_purchase_date, count(DISTINCT order_id) AS lifetime_orders,
       sum(final_price)::DECIMAL(20,2) AS lifetime_revenue, max(order_date) AS last_order_date,
       count(DISTINCT order_id) FILTER (delivery_status = 'RETURNED') AS lifetime_returns
FROM shop_customers LEFT JOIN shop_orders USING (customer_id) LEFT JOIN shop_order_items USING (order_id)
GROUP BY ALL
