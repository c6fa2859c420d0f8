SELECT city, product_name, category, sum(sale_price::DECIMAL(24, 2) * qty) AS revenue,
       rank() OVER (PARTITION BY city ORDER BY revenue DESC NULLS LAST) AS revenue_rank
FROM store_sales JOIN stores USING (store_id) JOIN products USING (product_id)
GROUP BY city, product_name, category
QUALIFY revenue_rank <= 3
