-- DuckDB divides decimals as doubles, so quotients are cut to thousandths in integers and then rounded.
WITH counted AS (
    SELECT store_id, product_id, snapshot_dt, max(stock_qty) AS stock_qty
    FROM inventory_snapshots
    WHERE COLUMNS(*) IS NOT NULL
    GROUP BY ALL
), sold AS (
    SELECT store_id, product_id, sale_dt AS snapshot_dt,
           sum(qty) AS units, sum(sale_price::DECIMAL(24, 2) * qty) AS value
    FROM store_sales
    GROUP BY ALL
), days AS (
    SELECT store_id, product_id, ifnull(units, 0) AS units, ifnull(value, 0) AS value,
           count(*) FILTER (stock_qty <= 0) OVER shelf AS out_days,
           count(*) FILTER (stock_qty > 0) OVER shelf AS stocked_days,
           if(stock_qty > 0, out_days, -stocked_days) AS weight
    FROM counted LEFT JOIN sold USING (store_id, product_id, snapshot_dt)
    WINDOW shelf AS (PARTITION BY store_id, product_id)
)
SELECT store_id, product_id, out_days, stocked_days,
       round(((greatest(sum(weight * units), 0) * 100)::HUGEINT * 1000
              // nullif((stocked_days * 100)::HUGEINT, 0))::DECIMAL(34, 0) * 0.001, 2) AS lost_units,
       round(((greatest(sum(weight * value), 0) * 100)::HUGEINT * 1000
              // nullif((stocked_days * 100)::HUGEINT, 0))::DECIMAL(34, 0) * 0.001, 2) AS lost_revenue
FROM days
WHERE out_days > 0 AND stocked_days > 0
GROUP BY store_id, product_id, out_days, stocked_days
