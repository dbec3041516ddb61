SELECT product_id, stock AS latest_stock, snapshot_date AS latest_snapshot_date
FROM shop_inventory
QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY product_id)
