SELECT 'duplicate_sales' AS check_name, count(*) AS n_findings FROM (
    SELECT sale_dt, store_id, product_id, sale_price, promo_id, count(*) AS cnt
    FROM store_sales
    GROUP BY ALL
    HAVING cnt > 1
)
UNION ALL
SELECT 'orphan_sales' AS check_name, count(*) AS n_findings FROM (
    SELECT sale_id
    FROM store_sales
    WHERE (store_id IN (SELECT store_id FROM stores) AND product_id IN (SELECT product_id FROM products)) IS NOT TRUE
)
UNION ALL
SELECT 'invalid_promo_dates' AS check_name, count(*) AS n_findings FROM (
    FROM promotions WHERE start_dt > end_dt
)
UNION ALL
SELECT 'invalid_sales_values' AS check_name, count(*) AS n_findings FROM (
    FROM store_sales WHERE NOT (qty > 0 AND sale_price >= 0)
)
UNION ALL
SELECT 'duplicate_snapshots' AS check_name, count(*) AS n_findings FROM (
    SELECT snapshot_dt, store_id, product_id, count(*) AS cnt
    FROM inventory_snapshots
    GROUP BY ALL
    HAVING cnt > 1
)
UNION ALL
SELECT 'oversold_stock' AS check_name, count(*) AS n_findings FROM (
    WITH pairs AS (
        SELECT *
        FROM store_sales
        JOIN (SELECT * RENAME (snapshot_dt AS sale_dt) FROM inventory_snapshots) USING (sale_dt, store_id, product_id)
    )
    SELECT sale_dt, store_id, product_id, sum(qty)::BIGINT AS sold_qty, max(stock_qty) AS stock_qty
    FROM pairs
    GROUP BY ALL
    HAVING sum(qty) > max(stock_qty)
)
