-- uses: price_errors
SELECT count(*) AS n, list(error ORDER BY error)[count(*) // 2 + 1] AS p50,
       list(error ORDER BY error)[count(*) * 99 // 100 + 1] AS p99, max(error) AS max_error,
       count(*) FILTER (error > 0.01) AS over_one_paisa, count(*) FILTER (error > 5) AS over_tolerance,
       avg(discount) AS mean_discount, max(discount) AS max_discount
FROM price_errors
