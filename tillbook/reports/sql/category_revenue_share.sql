-- DuckDB divides decimals as doubles, so quotients are cut to thousandths in integers and then rounded.
WITH categories AS (
    SELECT category, sum(sale_price::DECIMAL(24, 2) * qty) AS revenue
    FROM store_sales JOIN products USING (product_id)
    GROUP BY ALL
)
SELECT category, revenue,
       round(((revenue * 100)::HUGEINT * 100000
              // nullif((sum(revenue) OVER () * 100)::HUGEINT, 0))::DECIMAL(34, 0) * 0.001, 2) AS revenue_share_pct
FROM categories
