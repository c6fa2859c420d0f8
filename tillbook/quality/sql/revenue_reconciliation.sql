WITH lines AS (
    SELECT date_trunc('month', sale_dt)::DATE AS month_dt, ifnull(sale_price::DECIMAL(24, 2) * qty, 0) AS value,
           store_id IN (SELECT store_id FROM stores) AS has_store,
           product_id IN (SELECT product_id FROM products) AS has_product,
           row_number() OVER (PARTITION BY sale_id) > 1 AS is_copy
    FROM store_sales
)
SELECT month_dt,
       CASE WHEN has_store AND has_product THEN 'complete' WHEN has_product THEN 'no_store'
            WHEN has_store THEN 'no_product' ELSE 'neither' END AS link_status,
       count(*) AS sales_rows, sum(value) AS revenue,
       count(*) FILTER (is_copy) AS copied_rows, sum(if(is_copy, value, 0)) AS copied_revenue
FROM lines
GROUP BY ALL
