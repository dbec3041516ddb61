-- uses: valid_purchases
WITH banded AS (
    SELECT category, brand, location, device, payment_method, shipping_time_days::VARCHAR AS shipping_time_days,
           (floor(price / 5000) * 5000)::BIGINT::VARCHAR AS price,
           (floor(discount / 10) * 10)::BIGINT::VARCHAR AS discount,
           floor(rating)::BIGINT::VARCHAR AS rating,
           CASE WHEN stock = 0 THEN '0' WHEN stock < 20 THEN '<20'
                WHEN stock <= 100 THEN '20-100' ELSE '>100' END AS stock,
           (delivery_status = 'RETURNED')::INT AS returned
    FROM valid_purchases
), levels AS (
    SELECT dimension, level, count(*) AS orders, avg(returned) AS return_rate
    FROM (UNPIVOT banded ON COLUMNS(* EXCLUDE (returned)) INTO NAME dimension VALUE level)
    GROUP BY dimension, level
)
SELECT * EXCLUDE (variance), max(return_rate) OVER whole - min(return_rate) OVER whole AS spread,
       2 * sqrt(variance / min(orders) OVER whole) AS noise, spread >= 2 * noise AS real_spread
FROM (SELECT *, (SELECT avg(returned) * (1 - avg(returned)) FROM banded) AS variance FROM levels)
WINDOW whole AS (PARTITION BY dimension)
