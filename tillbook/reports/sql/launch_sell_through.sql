WITH sold AS (
    SELECT DISTINCT * FROM store_sales WHERE sale_dt IS NOT NULL AND store_id IS NOT NULL AND qty > 0
), counted AS (
    FROM inventory_snapshots WHERE COLUMNS(*) IS NOT NULL
), launches AS (
    SELECT product_id, category, min(sale_dt) AS launch
    FROM (SELECT product_id, sale_dt FROM sold UNION SELECT product_id, snapshot_dt FROM counted WHERE stock_qty > 0)
    JOIN products USING (product_id)
    GROUP BY ALL
), weeks AS (
    SELECT *, launch + (7 * week_no - 1)::INT AS week_end
    FROM (SELECT *, unnest(generate_series(1, (DATE '2026-04-01' - launch) // 7)) AS week_no FROM launches)
), last_counts AS (
    SELECT product_id, week_no, week_end, store_id, max(snapshot_dt) AS counted_on,
           arg_max(stock_qty, (snapshot_dt, stock_qty)) AS stock
    FROM weeks JOIN counted USING (product_id)
    WHERE snapshot_dt <= week_end
    GROUP BY ALL
), shelves AS (
    SELECT product_id, week_no, store_id,
           greatest(max(stock) - ifnull(sum(qty) FILTER (sale_dt BETWEEN counted_on AND week_end), 0), 0) AS remaining
    FROM last_counts LEFT JOIN sold USING (product_id, store_id)
    GROUP BY ALL
), stocks AS (
    SELECT product_id, week_no, sum(remaining) AS remaining FROM shelves GROUP BY ALL
), takings AS (
    SELECT product_id, week_no, sum(qty) AS units
    FROM weeks JOIN sold USING (product_id)
    WHERE sale_dt <= week_end
    GROUP BY ALL
), totals AS (
    SELECT date_trunc('month', launch)::DATE AS launch_month, category, week_no, count(*) AS n_products,
           ifnull(sum(units), 0)::BIGINT AS units_sold, ifnull(sum(remaining), 0)::BIGINT AS units_left
    FROM weeks LEFT JOIN takings USING (product_id, week_no) LEFT JOIN stocks USING (product_id, week_no)
    GROUP BY ALL
)
SELECT *, ((20001 * units_sold::HUGEINT + units_left) // nullif(2 * (units_sold + units_left), 0))::DECIMAL(35, 0)
          * 0.01 AS sell_through_pct
FROM totals
