-- uses: valid_purchases
SELECT strftime(purchase_date, '%Y-%m') AS month, count(*) AS orders, sum(final_price)::DECIMAL(20,2) AS revenue,
       avg((delivery_status = 'RETURNED')::INT) AS return_rate
FROM valid_purchases
GROUP BY month
