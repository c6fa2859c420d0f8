WITH lines AS (
    SELECT *, sale_dt + unnest([0, 1, 2, 3, 4, 5, 6]) AS week_end_dt FROM store_sales WHERE sale_dt IS NOT NULL
)
SELECT ifnull(promotions.promo_name, 'Без промо') AS promo_name, week_end_dt,
       count(*) AS sales_rows, sum(qty)::BIGINT AS units_sold, sum(sale_price::DECIMAL(24, 2) * qty) AS revenue
FROM lines LEFT JOIN promotions USING (promo_id)
GROUP BY ALL
