-- uses: seller_daily_series
WITH origins AS (
    SELECT seller_id, revenue::DOUBLE AS actual, (lag(revenue, 1) OVER days)::DOUBLE AS naive,
           (lag(revenue, 7) OVER days)::DOUBLE AS seasonal_naive_7,
           avg(revenue) OVER (days ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS ma_7
    FROM seller_daily_series
    WINDOW whole AS (PARTITION BY seller_id), days AS (PARTITION BY seller_id ORDER BY order_date)
    QUALIFY count(*) OVER whole >= 97
        AND list_contains(range(6, 91, 7), count(*) OVER whole - row_number() OVER days + 1)
)
SELECT seller_id, model, 100 * avg(abs((actual - predicted) / nullif(actual, 0))) AS mape,
       sqrt(avg(pow(actual - predicted, 2))) AS rmse, avg(abs(actual - predicted)) AS mae
FROM (UNPIVOT origins ON naive, seasonal_naive_7, ma_7 INTO NAME model VALUE predicted)
GROUP BY seller_id, model
