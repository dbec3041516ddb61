-- uses: valid_purchases
WITH homes AS (
    SELECT user_id, location FROM valid_purchases WHERE location IS NOT NULL GROUP BY user_id, location
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, max(purchase_date) DESC, location) = 1
)
SELECT user_id AS customer_id, homes.location AS home_city, min(purchase_date) AS first_purchase_date
FROM valid_purchases LEFT JOIN homes USING (user_id)
GROUP BY ALL
