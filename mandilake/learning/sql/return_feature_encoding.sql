-- uses: order_return_features
WITH train AS (SELECT * FROM order_return_features WHERE order_date < DATE '2025-10-01'),
learnt AS (
    SELECT avg(is_returned) AS prior, list_sort(list(DISTINCT payment_method)) AS methods,
           list_sort(list(DISTINCT device)) AS devices
    FROM train
)
SELECT order_item_id, CASE WHEN order_date < DATE '2025-10-01' THEN 'train' ELSE 'test' END AS split, is_returned,
       (SELECT (coalesce(sum(is_returned), 0) + 50 * prior) / (count(*) + 50)
        FROM train WHERE train.category = line.category) AS category_rate,
       (SELECT (coalesce(sum(is_returned), 0) + 50 * prior) / (count(*) + 50)
        FROM train WHERE train.brand = line.brand) AS brand_rate,
       CASE WHEN unit_price > -1 THEN ln(1 + unit_price::DOUBLE) END AS log_price, month(order_date)::INT AS month,
       list_transform(methods, lambda method: (method = payment_method)::INT) AS payment_onehot,
       list_transform(devices, lambda kind: (kind = device)::INT) AS device_onehot
FROM order_return_features AS line JOIN learnt ON prior IS NOT NULL
