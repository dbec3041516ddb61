-- uses: seller_daily_series
SELECT seller_id, order_date, revenue,
       lag(revenue, 1) OVER days AS lag1,
       lag(revenue, 2) OVER days AS lag2,
       lag(revenue, 3) OVER days AS lag3,
       lag(revenue, 7) OVER days AS lag7,
       lag(revenue, 14) OVER days AS lag14,
       lag(revenue, 21) OVER days AS lag21,
       lag(revenue, 28) OVER days AS lag28,
       avg(revenue) OVER (days ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS roll7,
       avg(revenue) OVER (days ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS roll28,
       stddev_pop(revenue) OVER (days ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS std7,
       (row_number() OVER days - 1)::INT AS t,
       (isodow(order_date) - 1)::INT AS dow, month(order_date)::INT AS month, dayofyear(order_date)::INT AS doy
FROM seller_daily_series
WINDOW days AS (PARTITION BY seller_id ORDER BY order_date)
QUALIFY t >= 28
