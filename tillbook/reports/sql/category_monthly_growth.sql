-- DuckDB divides decimals as doubles, so quotients are cut to thousandths in integers and then rounded.
WITH months AS (
    SELECT date_trunc('month', sale_dt)::DATE AS month_dt, city, category,
           sum(sale_price::DECIMAL(24, 2) * qty) AS revenue
    FROM store_sales JOIN stores USING (store_id) JOIN products USING (product_id)
    WHERE sale_dt IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT m.month_dt, m.city, m.category, m.revenue,
           max(e.revenue) FILTER (e.month_dt + INTERVAL 1 MONTH = m.month_dt) AS prev_month_revenue,
           max(e.revenue) FILTER (e.month_dt + INTERVAL 1 YEAR = m.month_dt) AS prev_year_revenue
    FROM months m JOIN months e ON e.city IS NOT DISTINCT FROM m.city AND e.category IS NOT DISTINCT FROM m.category
    GROUP BY ALL
)
SELECT *,
       round((((revenue - prev_month_revenue) * 100)::HUGEINT * 100000
              // nullif((greatest(prev_month_revenue, 0) * 100)::HUGEINT, 0))::DECIMAL(34, 0) * 0.001, 2) AS mom_pct,
       round((((revenue - prev_year_revenue) * 100)::HUGEINT * 100000
              // nullif((greatest(prev_year_revenue, 0) * 100)::HUGEINT, 0))::DECIMAL(34, 0) * 0.001, 2) AS yoy_pct
FROM compared
