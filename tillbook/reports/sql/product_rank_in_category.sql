SELECT category, product_name, sum(sale_price::DECIMAL(24, 2) * qty) AS revenue,
       dense_rank() OVER (PARTITION BY category ORDER BY revenue DESC NULLS LAST) AS category_rank
FROM store_sales JOIN products USING (product_id)
GROUP BY category, product_name
