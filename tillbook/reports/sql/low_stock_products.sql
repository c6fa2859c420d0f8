SELECT snapshot_dt, city, sku, product_name, category, stock_qty
FROM inventory_snapshots JOIN stores USING (store_id) JOIN products USING (product_id)
WHERE stock_qty <= 10
