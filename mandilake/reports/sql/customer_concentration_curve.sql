-- uses: ranked_customers
SELECT percentile::INT AS percentile, count(*) AS customers, sum(spend)::DECIMAL(20,2) AS revenue,
       min(spend)::DECIMAL(20,2) AS min_customer_revenue,
       sum(spend)::DOUBLE / (SELECT nullif(sum(spend), 0)::DOUBLE FROM ranked_customers) AS share
FROM ranked_customers JOIN range(1, 101) AS percentiles(percentile) ON place <= ceil(n * percentile / 100)
GROUP BY percentile
