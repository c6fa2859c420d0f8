-- DuckDB divides decimals as doubles, so quotients are cut to thousandths in integers and then rounded.
SELECT ifnull(promotions.promo_name, 'Без промо') AS promo_name,
       count(*) AS sales_rows, sum(qty)::BIGINT AS units_sold, sum(sale_price::DECIMAL(24, 2) * qty) AS revenue,
       round(((sum(sale_price) * 100)::HUGEINT * 1000
              // nullif((count(sale_price) * 100)::HUGEINT, 0))::DECIMAL(34, 0) * 0.001, 2) AS avg_sale_price
FROM store_sales LEFT JOIN promotions USING (promo_id)
GROUP BY ALL
