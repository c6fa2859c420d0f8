WITH stored (table_name, lookup_value, id) AS (
    SELECT 'store_sales', sale_dt::VARCHAR, sale_id FROM store_sales
    UNION ALL SELECT 'inventory_snapshots', snapshot_dt::VARCHAR, snapshot_id FROM inventory_snapshots
    UNION ALL SELECT 'products', category, product_id FROM products
)
SELECT table_name, lookup_value, count(*) AS n_rows, min(id) AS min_id, max(id) AS max_id FROM stored GROUP BY ALL
