WITH pairs AS (
    SELECT *
    FROM store_sales
    JOIN (SELECT * RENAME (snapshot_dt AS sale_dt) FROM inventory_snapshots) USING (sale_dt, store_id, product_id)
)
SELECT sale_dt, store_id, product_id, sum(qty)::BIGINT AS sold_qty, max(stock_qty) AS stock_qty
FROM pairs
GROUP BY ALL
HAVING sum(qty) > max(stock_qty)
