-- DuckDB divides decimals as doubles, so quotients are cut to thousandths in integers and then rounded.
WITH articles AS (
    SELECT sku, product_name, category,
           sum(sale_price::DECIMAL(24, 2) * qty) AS revenue,
           sum(cost_price::DECIMAL(24, 2) * qty) AS cost_total,
           sum((sale_price::DECIMAL(24, 2) - cost_price) * qty) AS gross_profit
    FROM store_sales JOIN products USING (product_id)
    GROUP BY ALL
)
SELECT *,
       round(((gross_profit * 100)::HUGEINT * 100000
              // nullif((revenue * 100)::HUGEINT, 0))::DECIMAL(34, 0) * 0.001, 2) AS margin_pct
FROM articles
