-- uses: gold_fact_sales
SELECT tile, label, sum(final_price)::DECIMAL(20,2) AS revenue, count(DISTINCT order_id) AS orders, count(*) AS lines,
       sum(final_price)::DOUBLE / count(DISTINCT order_id) AS aov,
       sum(final_price)::DOUBLE / (SELECT nullif(sum(final_price), 0)::DOUBLE FROM gold_fact_sales) AS share
FROM (
    SELECT order_id, final_price, unnest(['total', 'category', 'city', 'month']) AS tile,
           unnest(['all', category, ship_to_city, strftime(order_date, '%Y-%m')]) AS label
    FROM gold_fact_sales
)
GROUP BY tile, label
