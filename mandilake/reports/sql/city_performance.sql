-- uses: ordered_lines
SELECT ship_to_city AS city, sum(final_price)::DECIMAL(20,2) AS revenue, count(DISTINCT order_id) AS orders,
       coalesce(sum(final_price)::DOUBLE / nullif(sum(sum(final_price)) OVER (), 0)::DOUBLE, 0) AS revenue_share,
       coalesce(count(DISTINCT order_id) FILTER (delivery_status = 'DELAYED')
           / nullif(count(DISTINCT order_id) FILTER (delivery_status IN ('DELIVERED', 'DELAYED')), 0),
           0) AS delayed_rate,
       count(DISTINCT order_id) FILTER (delivery_status = 'RETURNED') / count(DISTINCT order_id) AS return_rate
FROM ordered_lines
GROUP BY ship_to_city
