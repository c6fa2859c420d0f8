WITH counted AS (
    SELECT store_id, product_id, snapshot_dt, max(stock_qty) AS stock_qty
    FROM inventory_snapshots
    WHERE COLUMNS(*) IS NOT NULL
    GROUP BY ALL
), steps AS (
    SELECT store_id, product_id, snapshot_dt, lag(snapshot_dt) OVER shelf AS prev_dt,
           lag(stock_qty) OVER shelf AS prev_stock, stock_qty
    FROM counted
    WINDOW shelf AS (PARTITION BY store_id, product_id ORDER BY snapshot_dt)
), sold AS (
    SELECT s.store_id, s.product_id, c.snapshot_dt AS prev_dt, sum(qty) AS units
    FROM store_sales s
    ASOF JOIN counted c ON s.store_id = c.store_id AND s.product_id = c.product_id AND s.sale_dt >= c.snapshot_dt
    GROUP BY ALL
)
SELECT steps.*, ifnull(units, 0)::BIGINT AS sold_qty, sold_qty + stock_qty - prev_stock AS movement
FROM steps LEFT JOIN sold USING (store_id, product_id, prev_dt)
WHERE movement != 0
