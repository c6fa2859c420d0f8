-- DuckDB divides decimals as doubles, so quotients are cut to thousandths in integers and then rounded.
WITH earners AS (
    SELECT product_id, sum(sale_price::DECIMAL(24, 2) * qty) AS revenue
    FROM store_sales JOIN products USING (product_id)
    GROUP BY ALL
    HAVING revenue > 0
), ranked AS (
    SELECT *, row_number() OVER best AS revenue_position, sum(revenue) OVER best AS so_far,
           sum(revenue) OVER () AS total
    FROM earners
    WINDOW best AS (ORDER BY revenue DESC, product_id)
)
SELECT product_id, revenue, revenue_position,
       round(((so_far * 100)::HUGEINT * 100000
              // nullif((total * 100)::HUGEINT, 0))::DECIMAL(34, 0) * 0.001, 2) AS cumulative_pct,
       CASE WHEN (so_far - revenue) * 100 < total * 80 THEN 'A'
            WHEN (so_far - revenue) * 100 < total * 95 THEN 'B'
            ELSE 'C' END AS abc_class
FROM ranked
