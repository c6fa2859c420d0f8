-- DuckDB divides decimals as doubles, so quotients are cut to thousandths in integers and then rounded.
WITH lines AS (
    SELECT city, sale_price::DECIMAL(24, 2) * qty AS value FROM store_sales JOIN stores USING (store_id)
)
SELECT city, count(*) AS sales_rows, sum(value) AS revenue,
       round(((sum(value) * 100)::HUGEINT * 1000
              // nullif((count(value) * 100)::HUGEINT, 0))::DECIMAL(34, 0) * 0.001, 2) AS avg_receipt
FROM lines
GROUP BY ALL
