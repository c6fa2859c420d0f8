WITH counted AS (
    SELECT store_id, product_id, snapshot_dt, max(stock_qty) AS stock_qty
    FROM inventory_snapshots
    WHERE COLUMNS(*) IS NOT NULL
    GROUP BY ALL
), closing AS (
    SELECT date_trunc('month', snapshot_dt)::DATE AS month_dt, store_id, product_id,
           arg_max(stock_qty, snapshot_dt) AS units
    FROM counted
    GROUP BY ALL
)
SELECT month_dt, store_id, category, count(*) AS n_products, sum(units)::BIGINT AS stock_units,
       sum(cost_price::DECIMAL(24, 2) * units) AS stock_value
FROM closing JOIN stores USING (store_id) JOIN products USING (product_id)
GROUP BY ALL
