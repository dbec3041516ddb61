-- Every feed row typed, beside the row as it arrived.
SELECT
    nullif(trim(user_id, ' '), '') AS user_id,
    nullif(trim(product_id, ' '), '') AS product_id,
    nullif(trim(category, ' '), '') AS category,
    nullif(trim(subcategory, ' '), '') AS subcategory,
    nullif(trim(brand, ' '), '') AS brand,
    TRY_CAST(regexp_extract(price, '^ *([+-]?[0-9.]+([eE][+-]?[0-9]+)?) *$', 1) AS DECIMAL(10,2)) AS price,
    TRY_CAST(regexp_extract(discount, '^ *([+-]?[0-9.]+([eE][+-]?[0-9]+)?) *$', 1) AS DECIMAL(4,2)) AS discount,
    TRY_CAST(regexp_extract(final_price, '^ *([+-]?[0-9.]+([eE][+-]?[0-9]+)?) *$', 1) AS DECIMAL(10,2)) AS final_price,
    TRY_CAST(regexp_extract(rating, '^ *([+-]?[0-9.]+([eE][+-]?[0-9]+)?) *$', 1) AS DECIMAL(2,1)) AS rating,
    TRY_CAST(regexp_extract(review_count, '^ *([+-]?[0-9]+) *$', 1) AS INTEGER) AS review_count,
    TRY_CAST(regexp_extract(stock, '^ *([+-]?[0-9]+) *$', 1) AS INTEGER) AS stock,
    nullif(trim(seller_id, ' '), '') AS seller_id,
    TRY_CAST(regexp_extract(seller_rating, '^ *([+-]?[0-9.]+([eE][+-]?[0-9]+)?) *$', 1) AS DECIMAL(2,1))
        AS seller_rating,
    TRY_CAST(regexp_extract(purchase_date, '^ *([0-9]{4}-[0-9]{2}-[0-9]{2}) *$', 1) AS DATE) AS purchase_date,
    TRY_CAST(regexp_extract(shipping_time_days, '^ *([+-]?[0-9]+) *$', 1) AS SMALLINT) AS shipping_time_days,
    nullif(trim(location, ' '), '') AS location,
    nullif(trim(device, ' '), '') AS device,
    nullif(trim(payment_method, ' '), '') AS payment_method,
    upper(nullif(trim(delivery_status, ' '), '')) AS delivery_status,
    landed_on,
    arrived
FROM raw_purchases AS arrived
