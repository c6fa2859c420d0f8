SELECT sale_id
FROM store_sales
WHERE (store_id IN (SELECT store_id FROM stores) AND product_id IN (SELECT product_id FROM products)) IS NOT TRUE
