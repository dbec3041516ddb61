-- uses: ordered_lines
WITH gaps AS (
    SELECT customer_id, order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap
    FROM shop_orders WHERE order_date <= DATE '2025-12-31' GROUP BY customer_id, order_date
)
SELECT customer_id, count(DISTINCT order_id) AS n_orders, (DATE '2025-12-31' - min(order_date))::INT AS tenure,
       (DATE '2025-12-31' - max(order_date))::INT AS recency,
       (SELECT coalesce(avg(gap), -1) FROM gaps WHERE gaps.customer_id = past.customer_id) AS avg_gap,
       sum(final_price)::DECIMAL(20,2) AS revenue,
       count(DISTINCT order_id) FILTER (delivery_status = 'RETURNED') / count(DISTINCT order_id) AS ret_rate,
       avg(discount_pct) AS avg_disc,
       (customer_id NOT IN (SELECT customer_id FROM shop_orders WHERE order_date > DATE '2025-12-31'))::INT AS churned
FROM ordered_lines AS past
WHERE order_date <= DATE '2025-12-31'
GROUP BY customer_id
