WITH city_days AS (
    SELECT sale_dt, city, sum(sale_price::DECIMAL(24, 2) * qty) AS revenue
    FROM store_sales JOIN stores USING (store_id)
    GROUP BY ALL
)
SELECT *, lag(revenue) OVER (PARTITION BY city ORDER BY sale_dt NULLS LAST) AS prev_revenue,
       revenue - ifnull(prev_revenue, 0) AS revenue_delta
FROM city_days
