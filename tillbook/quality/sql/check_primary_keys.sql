WITH ids (table_name, rule, id) AS (
    SELECT 'stores', 'store_id', store_id FROM stores
    UNION ALL SELECT 'products', 'product_id', product_id FROM products
    UNION ALL SELECT 'promotions', 'promo_id', promo_id FROM promotions
    UNION ALL SELECT 'store_sales', 'sale_id', sale_id FROM store_sales
    UNION ALL SELECT 'inventory_snapshots', 'snapshot_id', snapshot_id FROM inventory_snapshots
)
SELECT table_name, rule, id::VARCHAR AS row_key, count(*) AS n_rows
FROM ids
GROUP BY table_name, rule, id
HAVING n_rows > 1 OR id IS NULL
