-- uses: ordered_lines
SELECT order_date, sum(final_price)::DECIMAL(20,2) AS revenue FROM ordered_lines GROUP BY order_date
