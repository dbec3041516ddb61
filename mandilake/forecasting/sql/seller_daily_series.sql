-- uses: ordered_lines
WITH sold AS (
    SELECT seller_id, order_date, sum(final_price)::DECIMAL(20,2) AS revenue FROM ordered_lines GROUP BY ALL
), calendar AS (
    SELECT seller_id, unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS order_date
    FROM sold GROUP BY seller_id HAVING count(*) >= 60
)
SELECT calendar.seller_id, calendar.order_date, revenue, calendar.order_date > sold.order_date AS filled
FROM calendar ASOF JOIN sold ON calendar.seller_id = sold.seller_id AND calendar.order_date >= sold.order_date
