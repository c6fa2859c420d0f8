-- DuckDB divides decimals as doubles, so quotients are cut to thousandths in integers and then rounded.
WITH sheets AS (
    SELECT date_trunc('month', sale_dt)::DATE AS month_dt, store_id, city,
           sum(sale_price::DECIMAL(24, 2) * qty) AS revenue,
           sum((sale_price::DECIMAL(24, 2) - cost_price) * qty) AS gross_profit,
           count(*) AS n_lines, count(promo_id) AS n_promoted
    FROM store_sales JOIN stores USING (store_id) JOIN products USING (product_id)
    WHERE sale_dt IS NOT NULL
    GROUP BY ALL
), low AS (
    SELECT date_trunc('month', snapshot_dt)::DATE AS month_dt, store_id, count(DISTINCT product_id) AS n_low
    FROM inventory_snapshots JOIN products USING (product_id)
    WHERE stock_qty <= 10
    GROUP BY ALL
)
SELECT month_dt, store_id, city, revenue, gross_profit,
       round(((gross_profit * 100)::HUGEINT * 100000
              // nullif((revenue * 100)::HUGEINT, 0))::DECIMAL(34, 0) * 0.001, 2) AS margin_pct,
       round(((n_promoted * 100)::HUGEINT * 100000
              // nullif((n_lines * 100)::HUGEINT, 0))::DECIMAL(34, 0) * 0.001, 2) AS promo_rows_pct,
       rank() OVER (PARTITION BY month_dt, city ORDER BY revenue DESC NULLS LAST) AS city_rank,
       ifnull(n_low, 0) AS low_stock_products
FROM sheets LEFT JOIN low USING (month_dt, store_id)
