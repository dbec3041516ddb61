-- uses: latest_snapshots
SELECT product_id, (row_number() OVER (ORDER BY latest_stock, product_id))::INT AS reorder_rank, category, brand,
       current_price, latest_stock, latest_snapshot_date
FROM shop_products JOIN latest_snapshots USING (product_id)
WHERE latest_stock < 20
QUALIFY reorder_rank <= 50
