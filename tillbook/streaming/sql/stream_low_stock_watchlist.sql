WITH counted AS (
    SELECT store_id, product_id, snapshot_dt, max(stock_qty) AS stock_qty
    FROM inventory_snapshots
    WHERE COLUMNS(*) IS NOT NULL
    GROUP BY ALL
)
SELECT store_id, product_id, city, sku, product_name, snapshot_dt, stock_qty
FROM counted JOIN stores USING (store_id) JOIN products USING (product_id)
QUALIFY snapshot_dt = max(snapshot_dt) OVER (PARTITION BY store_id, product_id) AND stock_qty <= 10
