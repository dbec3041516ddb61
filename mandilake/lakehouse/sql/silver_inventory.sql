-- uses: valid_purchases
SELECT product_id, purchase_date AS snapshot_date, stock
FROM valid_purchases
QUALIFY row_number() OVER (PARTITION BY product_id, purchase_date ORDER BY landed_on DESC, stock) = 1
