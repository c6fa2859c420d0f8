SELECT city, product_name, (sum(count(*)) OVER (PARTITION BY city))::BIGINT AS city_rows, count(*) AS est_rows
FROM store_sales JOIN stores USING (store_id) JOIN products USING (product_id)
WHERE city IS NOT NULL AND product_name IS NOT NULL
GROUP BY city, product_name
QUALIFY est_rows >= city_rows * 0.0015::DOUBLE
