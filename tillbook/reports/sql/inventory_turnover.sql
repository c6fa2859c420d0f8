WITH counted AS (
    SELECT store_id, product_id, snapshot_dt, max(stock_qty) AS stock_qty
    FROM inventory_snapshots
    WHERE COLUMNS(*) IS NOT NULL
    GROUP BY ALL
), held AS (
    SELECT date_trunc('month', snapshot_dt)::DATE AS month_dt, store_id, product_id,
           avg(greatest(stock_qty, 0)) AS stock
    FROM counted
    GROUP BY ALL
), sold AS (
    SELECT date_trunc('month', sale_dt)::DATE AS month_dt, store_id, product_id, sum(qty)::BIGINT AS units
    FROM store_sales
    GROUP BY ALL
), totals AS (
    SELECT month_dt, store_id, category, sum(stock * cost_price) AS avg_stock_value,
           sum(cost_price::DECIMAL(24, 2) * ifnull(units, 0)) AS cost_of_sales
    FROM held LEFT JOIN sold USING (month_dt, store_id, product_id)
    JOIN stores USING (store_id) JOIN products USING (product_id)
    WHERE cost_price > 0
    GROUP BY ALL
)
SELECT *, cost_of_sales / nullif(avg_stock_value, 0) AS turnover FROM totals
