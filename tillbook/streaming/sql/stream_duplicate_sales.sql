SELECT sale_dt, store_id, product_id, sale_price, promo_id, count(*) AS cnt,
       min(sale_id) AS min_sale_id, max(sale_id) AS max_sale_id
FROM store_sales
GROUP BY ALL
HAVING cnt > 1
