WITH sold AS (
    SELECT product_id, sale_dt, count(*) AS n, sum(qty)::BIGINT AS units, sum(sale_price::DECIMAL(24, 2) * qty) AS revenue
    FROM store_sales
    WHERE store_id = 1
    GROUP BY ALL
), counted AS (
    SELECT product_id, snapshot_dt, count(*) AS n, max(stock_qty) AS stock_qty
    FROM inventory_snapshots
    WHERE store_id = 1
    GROUP BY ALL
), store AS (
    SELECT ifnull(s.product_id, c.product_id) AS product_id, ifnull(sale_dt, snapshot_dt) AS day_dt,
           ifnull(s.n, 0) AS sales_rows, ifnull(c.n, 0) AS snapshot_rows, units AS units_sold, revenue, stock_qty
    FROM sold s FULL JOIN counted c
        ON s.product_id IS NOT DISTINCT FROM c.product_id AND sale_dt IS NOT DISTINCT FROM snapshot_dt
), shelf AS (
    FROM store
    WHERE product_id = (
        SELECT product_id FROM counted WHERE product_id IS NOT NULL GROUP BY product_id ORDER BY -sum(n), product_id LIMIT 1
    )
)
SELECT 'store' AS lookup_kind, * FROM store
UNION ALL
SELECT 'shelf', * FROM shelf
UNION ALL
SELECT 'shelf_period', * FROM shelf WHERE day_dt BETWEEN DATE '2026-01-01' AND DATE '2026-03-31'
