-- One row per valid purchase and numeric column. A row of nulls keeps the columns of an empty feed.
-- uses: valid_purchases
SELECT unnest(['price', 'discount', 'final_price', 'rating', 'review_count', 'stock', 'seller_rating',
               'shipping_time_days']) AS column_name,
       unnest([price, discount, final_price, rating, review_count, stock, seller_rating,
               shipping_time_days])::DOUBLE AS value
FROM (FROM valid_purchases UNION ALL BY NAME SELECT NULL AS price)
