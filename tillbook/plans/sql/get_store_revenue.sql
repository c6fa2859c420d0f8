SELECT sale_dt, sum(sale_price::DECIMAL(24, 2) * qty) AS revenue
FROM store_sales
WHERE store_id = 1 AND year(sale_dt) = 2026 AND quarter(sale_dt) = 1
GROUP BY ALL
