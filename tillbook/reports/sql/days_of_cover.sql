-- DuckDB divides decimals as doubles, so quotients are cut to thousandths in integers and then rounded.
WITH counted AS (
    SELECT store_id, product_id, snapshot_dt, max(stock_qty) AS stock_qty
    FROM inventory_snapshots
    WHERE COLUMNS(*) IS NOT NULL
    GROUP BY ALL
), latest AS (
    FROM counted QUALIFY snapshot_dt = max(snapshot_dt) OVER (PARTITION BY store_id, product_id)
), rated AS (
    SELECT store_id, product_id, snapshot_dt, stock_qty,
           ifnull(sum(qty) FILTER (snapshot_dt - sale_dt BETWEEN 1 AND 28), 0)::BIGINT AS sold_28d
    FROM latest LEFT JOIN store_sales USING (store_id, product_id)
    GROUP BY store_id, product_id, snapshot_dt, stock_qty
)
SELECT *, CASE WHEN stock_qty <= 0 THEN 'out' WHEN sold_28d <= 0 THEN 'idle' ELSE 'selling' END AS status,
       CASE WHEN status = 'selling' THEN
           round(((stock_qty::BIGINT * 28 * 100)::HUGEINT * 1000
                  // nullif((sold_28d * 100)::HUGEINT, 0))::DECIMAL(34, 0) * 0.001, 2)
       END AS cover_days
FROM rated
