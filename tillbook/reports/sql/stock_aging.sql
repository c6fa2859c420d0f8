WITH counts AS (
    SELECT store_id, product_id, snapshot_dt, max(stock_qty)::BIGINT AS stock
    FROM inventory_snapshots
    WHERE snapshot_dt <= DATE '2026-03-31' AND stock_qty IS NOT NULL
    GROUP BY ALL
), sold AS (
    SELECT c.store_id, c.product_id, snapshot_dt, sum(qty) AS sold_after
    FROM store_sales s ASOF JOIN counts c
      ON s.store_id = c.store_id AND s.product_id = c.product_id AND sale_dt >= snapshot_dt
    GROUP BY ALL
), deliveries AS (
    SELECT store_id, product_id, snapshot_dt, stock,
           if(lag(stock) OVER shelf IS NULL, 1e10::BIGINT,
              greatest(stock - lag(stock - coalesce(sold_after, 0)) OVER shelf, 0)) AS delivered
    FROM counts LEFT JOIN sold USING (store_id, product_id, snapshot_dt)
    WINDOW shelf AS (PARTITION BY store_id, product_id ORDER BY snapshot_dt)
), lots AS (
    SELECT *, first(stock) OVER newest_first AS on_hand, sum(delivered) OVER newest_first AS piled,
           (least(piled, on_hand) - least(piled - delivered, on_hand))::BIGINT AS units
    FROM deliveries
    WINDOW newest_first AS (PARTITION BY store_id, product_id ORDER BY snapshot_dt DESC)
    QUALIFY first(snapshot_dt) OVER newest_first >= DATE '2026-03-25'
)
SELECT store_id, category, ((DATE '2026-03-31' - snapshot_dt) // 30 * 30)::INT AS min_age_days,
       sum(units)::BIGINT AS stock_units, sum(cost_price::DECIMAL(24, 2) * units) AS stock_value
FROM lots JOIN products USING (product_id) JOIN stores USING (store_id)
WHERE units > 0
GROUP BY ALL
