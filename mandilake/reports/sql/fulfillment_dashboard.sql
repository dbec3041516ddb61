-- uses: gold_fact_sales
WITH sold AS (SELECT DISTINCT order_id, delivery_status AS status FROM gold_fact_sales)
SELECT delivery_status, count(DISTINCT order_id) AS orders, count(*) AS lines,
       sum(final_price)::DECIMAL(20,2) AS revenue,
       (SELECT avg((status = 'RETURNED')::INT) FROM sold) AS return_rate,
       (SELECT avg((status = 'DELAYED')::INT) FROM sold WHERE status IN ('DELIVERED', 'DELAYED')) AS delayed_rate,
       (SELECT count(*) FROM sold WHERE status = 'IN TRANSIT') AS in_transit
FROM gold_fact_sales
GROUP BY delivery_status
