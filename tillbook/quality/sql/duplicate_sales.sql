SELECT sale_dt, store_id, product_id, sale_price, promo_id, count(*) AS cnt
FROM store_sales
GROUP BY ALL
HAVING cnt > 1
