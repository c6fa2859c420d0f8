WITH cells (table_name, id, rule, missing) AS (
    SELECT 'stores', * FROM (
        UNPIVOT (SELECT store_id AS id, COLUMNS(* EXCLUDE (store_id)) IS NULL FROM stores)
        ON COLUMNS(* EXCLUDE (id)))
    UNION ALL
    SELECT 'products', * FROM (
        UNPIVOT (SELECT product_id AS id, COLUMNS(* EXCLUDE (product_id)) IS NULL FROM products)
        ON COLUMNS(* EXCLUDE (id)))
    UNION ALL
    SELECT 'promotions', * FROM (
        UNPIVOT (SELECT promo_id AS id, COLUMNS(* EXCLUDE (promo_id)) IS NULL FROM promotions)
        ON COLUMNS(* EXCLUDE (id)))
    UNION ALL
    SELECT 'store_sales', * FROM (
        UNPIVOT (SELECT sale_id AS id, COLUMNS(* EXCLUDE (sale_id, promo_id)) IS NULL FROM store_sales)
        ON COLUMNS(* EXCLUDE (id)))
    UNION ALL
    SELECT 'inventory_snapshots', * FROM (
        UNPIVOT (SELECT snapshot_id AS id, COLUMNS(* EXCLUDE (snapshot_id)) IS NULL FROM inventory_snapshots)
        ON COLUMNS(* EXCLUDE (id)))
)
SELECT table_name, rule, id::VARCHAR AS row_key, count(*) AS n_rows FROM cells WHERE missing GROUP BY ALL
