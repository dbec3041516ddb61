-- uses: valid_purchases, silver_quarantine
UNPIVOT (
    SELECT count(DISTINCT user_id) AS customers, count(DISTINCT seller_id) AS sellers,
           count(DISTINCT product_id) AS products, count(DISTINCT (product_id, purchase_date)) AS inventory,
           count(*) AS orders, count(*) AS order_items, (SELECT count(*) FROM silver_quarantine) AS quarantine
    FROM valid_purchases
) ON COLUMNS(*) INTO NAME table_name VALUE row_count
