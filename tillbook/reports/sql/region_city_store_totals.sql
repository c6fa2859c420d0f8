WITH lines AS (
    SELECT *, date_trunc('month', sale_dt)::DATE AS month_dt
    FROM store_sales JOIN stores USING (store_id) JOIN products USING (product_id)
    WHERE sale_dt IS NOT NULL
), levels AS (
    SELECT 'store' AS level, * FROM lines
    UNION ALL BY NAME SELECT 'city' AS level, * EXCLUDE (store_id) FROM lines
    UNION ALL BY NAME SELECT 'region' AS level, * EXCLUDE (store_id, city) FROM lines
    UNION ALL BY NAME SELECT 'chain' AS level, * EXCLUDE (store_id, city, region) FROM lines
)
SELECT month_dt, level, region, city, store_id,
       sum(qty)::BIGINT AS total_qty,
       sum(sale_price::DECIMAL(24, 2) * qty) AS revenue,
       sum((sale_price::DECIMAL(24, 2) - cost_price) * qty) AS gross_profit
FROM levels
GROUP BY ALL
