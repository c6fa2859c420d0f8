SELECT snapshot_dt, store_name, city, sku, product_name, stock_qty
FROM inventory_snapshots JOIN stores USING (store_id) JOIN products USING (product_id)
WHERE snapshot_dt = '2026-02-07' AND stock_qty <= 10
