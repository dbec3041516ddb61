-- uses: ordered_lines
SELECT sum(final_price) AS spend, row_number() OVER (ORDER BY sum(final_price) DESC) AS place, count(*) OVER () AS n
FROM ordered_lines
GROUP BY customer_id
