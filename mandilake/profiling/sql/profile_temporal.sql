-- uses: valid_purchases, profile_monthly
WITH by_day AS (
    SELECT count(*) AS orders, row_number() OVER (ORDER BY count(*)) - 1 AS place, count(*) OVER () AS days
    FROM valid_purchases GROUP BY purchase_date
)
SELECT min(month) AS first_month, max(month) AS last_month, count(*) AS months, (SELECT count(*) FROM by_day) AS days,
       arg_min(revenue, month) AS first_month_revenue, arg_max(revenue, month) AS last_month_revenue,
       min(return_rate) AS min_return_rate, max(return_rate) AS max_return_rate,
       (SELECT orders FROM by_day WHERE place = days // 2) AS median_daily_orders
FROM profile_monthly
