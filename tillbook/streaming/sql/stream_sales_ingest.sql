SELECT DISTINCT *,
       CASE WHEN sale_dt IS NULL OR store_id IS NULL OR product_id IS NULL OR qty IS NULL OR sale_price IS NULL
                THEN 'null'
            WHEN qty < 1 OR sale_price < 0 THEN 'range'
            WHEN store_id IN (SELECT store_id FROM stores) AND product_id IN (SELECT product_id FROM products)
             AND (promo_id IS NULL OR promo_id IN (SELECT promo_id FROM promotions)) THEN 'accepted'
            ELSE 'parent'
       END AS status
FROM store_sales
