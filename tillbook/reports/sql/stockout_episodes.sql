WITH counted AS (
    SELECT store_id, product_id, snapshot_dt, max(stock_qty) AS stock_qty
    FROM inventory_snapshots
    WHERE COLUMNS(*) IS NOT NULL
    GROUP BY ALL
)
SELECT empty.store_id, empty.product_id, min(empty.snapshot_dt) AS start_dt, max(empty.snapshot_dt) AS end_dt,
       count(*) AS counted_days, refill.snapshot_dt AS restocked_dt
FROM (FROM counted WHERE stock_qty <= 0) empty
ASOF LEFT JOIN (FROM counted WHERE stock_qty > 0) refill
    ON empty.store_id = refill.store_id AND empty.product_id = refill.product_id
    AND empty.snapshot_dt < refill.snapshot_dt
GROUP BY ALL
