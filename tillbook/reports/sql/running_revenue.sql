WITH city_days AS (
    SELECT sale_dt, city, sum(sale_price::DECIMAL(24, 2) * qty) AS daily_revenue
    FROM store_sales JOIN stores USING (store_id)
    GROUP BY ALL
)
SELECT *, sum(daily_revenue) OVER (PARTITION BY city ORDER BY sale_dt NULLS LAST) AS running_revenue
FROM city_days
