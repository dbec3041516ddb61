-- uses: ordered_lines
SELECT order_date, count(DISTINCT order_id) AS orders, count(*) AS lines, sum(final_price)::DECIMAL(20,2) AS revenue
FROM ordered_lines
WHERE order_date IN (SELECT DISTINCT order_date FROM shop_orders ORDER BY 1 DESC LIMIT 30)
GROUP BY order_date
