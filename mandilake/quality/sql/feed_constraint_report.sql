-- A value's verdict is null if it could not be typed. A row that never landed keeps the columns of an empty feed.
-- uses: typed_feed
SELECT column_name,
       count(landed_on) FILTER (coalesce(trim(text, ' '), '') = '') AS missing,
       count(*) FILTER (trim(text, ' ') <> '' AND allowed IS NULL) AS unparseable,
       count(*) FILTER (NOT allowed) AS out_of_domain,
       count(*) FILTER (allowed) AS ok
FROM (FROM typed_feed UNION ALL BY NAME SELECT NULL AS landed_on), LATERAL (VALUES
    ('user_id', arrived.user_id, user_id <> ''),
    ('product_id', arrived.product_id, product_id <> ''),
    ('category', arrived.category, category IN ('Electronics', 'Home', 'Sports', 'Beauty', 'Clothing')),
    ('subcategory', arrived.subcategory, subcategory <> ''),
    ('brand', arrived.brand, brand <> ''),
    ('price', arrived.price, price > 0),
    ('discount', arrived.discount, discount BETWEEN 0 AND 70),
    ('final_price', arrived.final_price, final_price >= 0),
    ('rating', arrived.rating, rating BETWEEN 0 AND 5),
    ('review_count', arrived.review_count, review_count >= 0),
    ('stock', arrived.stock, stock BETWEEN 0 AND 500),
    ('seller_id', arrived.seller_id, seller_id <> ''),
    ('seller_rating', arrived.seller_rating, seller_rating BETWEEN 0 AND 5),
    ('purchase_date', arrived.purchase_date, purchase_date BETWEEN '2024-03-31' AND '2026-03-31'),
    ('shipping_time_days', arrived.shipping_time_days, shipping_time_days BETWEEN 1 AND 6),
    ('location', arrived.location, location <> ''),
    ('device', arrived.device, device IN ('Mobile App', 'Web', 'Tablet')),
    ('payment_method', arrived.payment_method,
     payment_method IN ('UPI', 'Credit Card', 'Debit Card', 'Cash on Delivery')),
    ('delivery_status', arrived.delivery_status,
     delivery_status IN ('IN TRANSIT', 'DELIVERED', 'DELAYED', 'RETURNED'))
) AS verdicts(column_name, text, allowed)
GROUP BY column_name
