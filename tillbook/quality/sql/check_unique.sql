WITH claimed (table_name, rule, row_key) AS (
    SELECT 'products', 'sku', sku FROM products
    UNION ALL
    SELECT 'inventory_snapshots', 'day_store_product', snapshot_dt || '|' || store_id || '|' || product_id
    FROM inventory_snapshots
)
SELECT *, count(*) AS n_rows FROM claimed WHERE row_key IS NOT NULL GROUP BY ALL HAVING n_rows > 1
