WITH points AS (
    SELECT category, store_id, product_id, sale_dt, sum(qty) AS units,
           (sum(sale_price::DECIMAL(24, 2) * qty) * 100)::HUGEINT AS cents
    FROM (SELECT DISTINCT * FROM store_sales) JOIN products USING (product_id)
    WHERE sale_dt IS NOT NULL AND store_id IS NOT NULL AND qty > 0 AND sale_price > 0
    GROUP BY ALL
), centred AS (
    SELECT category, store_id, product_id, cents // units + cents % units / units AS price,
           min(price) OVER shelf < max(price) OVER shelf AS repriced,
           ln(price) - avg(ln(price)) OVER shelf AS x, ln(units) - avg(ln(units)) OVER shelf AS y
    FROM points
    WINDOW shelf AS (PARTITION BY store_id, product_id)
)
SELECT category, count(*) AS n_points, count(DISTINCT (store_id, product_id)) AS n_shelves,
       CASE WHEN bool_or(repriced) THEN sum(x * y) / sum(x * x) END AS elasticity
FROM centred
GROUP BY category
