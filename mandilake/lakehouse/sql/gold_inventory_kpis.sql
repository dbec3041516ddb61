-- uses: latest_snapshots
SELECT product_id, category, brand, latest_stock, latest_snapshot_date, latest_stock < 20 AS is_stock_critical
FROM shop_products JOIN latest_snapshots USING (product_id)
