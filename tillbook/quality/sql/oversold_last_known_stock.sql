WITH counted AS (
    SELECT store_id, product_id, snapshot_dt, max(stock_qty) AS stock_qty
    FROM inventory_snapshots
    WHERE COLUMNS(*) IS NOT NULL
    GROUP BY ALL
), sold AS (
    SELECT sale_dt, store_id, product_id, ifnull(sum(qty), 0) AS units FROM store_sales GROUP BY ALL
)
SELECT sale_dt, s.store_id, s.product_id, snapshot_dt, stock_qty,
       (sum(units) OVER (PARTITION BY s.store_id, s.product_id, snapshot_dt ORDER BY sale_dt))::BIGINT AS sold_since
FROM sold s
ASOF JOIN counted c ON s.store_id = c.store_id AND s.product_id = c.product_id AND sale_dt >= snapshot_dt
QUALIFY sold_since > stock_qty
