-- uses: gold_fact_sales
SELECT strftime(order_month, '%Y-%m') AS month, category, sum(final_price)::DECIMAL(20,2) AS revenue
FROM gold_fact_sales
WHERE order_month IN (SELECT DISTINCT date_trunc('month', order_date) FROM shop_orders ORDER BY 1 DESC LIMIT 12)
GROUP BY ALL
