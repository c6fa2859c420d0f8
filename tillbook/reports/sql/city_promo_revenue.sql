SELECT city, ifnull(promotions.promo_name, 'Без промо') AS promo_name, sum(sale_price::DECIMAL(24, 2) * qty) AS revenue
FROM store_sales JOIN stores USING (store_id) LEFT JOIN promotions USING (promo_id)
GROUP BY ALL
