-- uses: kpi_overview, city_performance, seller_performance
WITH large_sellers AS (SELECT * FROM seller_performance ORDER BY revenue DESC, seller_id LIMIT 20)
SELECT 'reorder' AS topic, NULL::VARCHAR AS subject, stock_critical::DOUBLE AS value
FROM kpi_overview WHERE stock_critical > 0
UNION ALL
(SELECT 'delays', city, delayed_rate FROM city_performance ORDER BY delayed_rate DESC, revenue DESC, city LIMIT 1)
UNION ALL
(SELECT 'returns', seller_id, return_rate FROM large_sellers WHERE return_rate > 0
 ORDER BY return_rate DESC, revenue DESC, seller_id LIMIT 1)
