WITH faults (table_name, rule, id) AS (
    SELECT 'store_sales', 'store_id', sale_id FROM store_sales
        WHERE store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM stores)
    UNION ALL SELECT 'store_sales', 'product_id', sale_id FROM store_sales
        WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products)
    UNION ALL SELECT 'store_sales', 'promo_id', sale_id FROM store_sales
        WHERE promo_id IS NOT NULL AND promo_id NOT IN (SELECT promo_id FROM promotions)
    UNION ALL SELECT 'inventory_snapshots', 'store_id', snapshot_id FROM inventory_snapshots
        WHERE store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM stores)
    UNION ALL SELECT 'inventory_snapshots', 'product_id', snapshot_id FROM inventory_snapshots
        WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products)
)
SELECT table_name, rule, id::VARCHAR AS row_key, count(*) AS n_rows FROM faults GROUP BY ALL
