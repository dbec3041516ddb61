-- uses: gold_fact_sales
SELECT category, brand, count(*) AS lines, sum(final_price)::DECIMAL(20,2) AS revenue,
       sum(estimated_line_margin)::DECIMAL(20,2) AS estimated_margin,
       sum(estimated_line_margin)::DOUBLE / nullif(sum(final_price), 0)::DOUBLE AS estimated_margin_rate
FROM gold_fact_sales
GROUP BY category, brand
