-- uses: gold_fact_sales
SELECT order_date, delivery_status, count(DISTINCT order_id) AS orders, count(*) AS lines,
       sum(final_price)::DECIMAL(20,2) AS revenue, sum(final_price)::DOUBLE / count(DISTINCT order_id) AS aov
FROM gold_fact_sales
GROUP BY ALL
