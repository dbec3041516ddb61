-- uses: daily_revenue
WITH calendar AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS order_date
    FROM daily_revenue
)
SELECT calendar.order_date, revenue, calendar.order_date > daily_revenue.order_date AS filled
FROM calendar ASOF JOIN daily_revenue ON calendar.order_date >= daily_revenue.order_date
