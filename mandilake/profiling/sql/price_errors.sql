-- uses: typed_feed
SELECT abs(final_price - round(price::DECIMAL(20,2) * (100 - discount) * 0.01, 2))::DECIMAL(20,2) AS error, discount
FROM typed_feed
WHERE price IS NOT NULL AND discount IS NOT NULL AND final_price IS NOT NULL
