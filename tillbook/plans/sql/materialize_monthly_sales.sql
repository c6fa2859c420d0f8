SELECT date_trunc('month', sale_dt)::DATE AS month_dt, store_id, city, product_id, product_name, category,
       sum(qty)::BIGINT AS total_qty,
       sum(sale_price::DECIMAL(24, 2) * qty) AS revenue,
       sum((sale_price::DECIMAL(24, 2) - cost_price) * qty) AS gross_profit
FROM store_sales JOIN stores USING (store_id) JOIN products USING (product_id)
GROUP BY ALL
