SELECT customer_id, max(order_date) AS last_order_date, avg(gap) AS avg_gap,
       (max(today) - max(order_date))::INT AS days_quiet, days_quiet / avg_gap AS gaps_missed
FROM (
    SELECT customer_id, order_date, max(order_date) OVER () AS today,
           order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap
    FROM shop_orders GROUP BY customer_id, order_date
)
GROUP BY customer_id
HAVING days_quiet > 90 AND days_quiet > avg_gap
