-- DuckDB divides decimals as doubles, so quotients are cut to thousandths in integers and then rounded.
WITH totals AS (
    SELECT promo_id, category,
           sum(sale_price::DECIMAL(24, 2) * qty) AS revenue,
           sum((sale_price::DECIMAL(24, 2) - cost_price) * qty) AS gross_profit,
           count(*) FILTER (sale_price < cost_price) AS rows_below_cost
    FROM store_sales JOIN products USING (product_id)
    GROUP BY ALL
), margins AS (
    SELECT *,
           round(((gross_profit * 100)::HUGEINT * 100000
                  // nullif((revenue * 100)::HUGEINT, 0))::DECIMAL(34, 0) * 0.001, 2) AS margin_pct
    FROM totals
)
SELECT promoted.*, regular.margin_pct AS regular_margin_pct
FROM margins promoted
LEFT JOIN (FROM margins WHERE promo_id IS NULL) regular ON regular.category IS NOT DISTINCT FROM promoted.category
WHERE promoted.promo_id IN (SELECT promo_id FROM promotions)
