WITH counted AS (
    SELECT store_id, product_id, snapshot_dt, max(stock_qty) AS stock_qty
    FROM inventory_snapshots
    WHERE COLUMNS(*) IS NOT NULL
    GROUP BY ALL
), sold AS (
    SELECT sale_dt AS snapshot_dt, store_id, product_id, sum(qty)::BIGINT AS sold_qty
    FROM (SELECT DISTINCT * FROM store_sales)
    GROUP BY ALL
)
SELECT snapshot_dt AS sale_dt, store_id, product_id, sold_qty, stock_qty
FROM sold JOIN counted USING (snapshot_dt, store_id, product_id)
WHERE sold_qty > stock_qty
