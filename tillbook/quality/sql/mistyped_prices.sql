WITH usual AS (
    SELECT product_id, quantile_disc(sale_price, 0.5) AS usual_price FROM store_sales WHERE sale_price > 0 GROUP BY ALL
)
FROM store_sales JOIN usual USING (product_id)
WHERE sale_price > 0 AND (sale_price > 8 * usual_price OR 8 * sale_price < usual_price)
