-- uses: valid_purchases
WITH bands AS (
    SELECT CASE WHEN rating <= 0 THEN 'other' WHEN rating <= 3 THEN '(0, 3]' WHEN rating <= 4 THEN '(3, 4]'
                WHEN rating <= 5 THEN '(4, 5]' ELSE 'other' END AS band,
           count(*) AS n, avg((delivery_status = 'RETURNED')::INT) AS p, pow(1.96, 2) / count(*) AS shrink
    FROM valid_purchases GROUP BY band
)
SELECT band, n AS orders, p AS return_rate,
       (p + shrink / 2 - sqrt(shrink * p * (1 - p) + shrink * shrink / 4)) / (1 + shrink) AS low,
       (p + shrink / 2 + sqrt(shrink * p * (1 - p) + shrink * shrink / 4)) / (1 + shrink) AS high
FROM bands
