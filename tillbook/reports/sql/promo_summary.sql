SELECT ifnull(promotions.promo_name, 'Без промо') AS promo_name,
       count(*) AS sales_rows, sum(qty)::BIGINT AS units_sold, sum(sale_price::DECIMAL(24, 2) * qty) AS revenue
FROM store_sales LEFT JOIN promotions USING (promo_id)
GROUP BY ALL
