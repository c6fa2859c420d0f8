WITH lines AS (
    SELECT line_id, batch_id, store_id, product_id, promo_id,
           CASE WHEN trim(sale_dt, ' ') SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}' AND trim(sale_dt, ' ') >= '0001'
                THEN try_cast(trim(sale_dt, ' ') AS DATE) END AS sale_dt,
           CASE WHEN trim(qty, ' ') SIMILAR TO '[+-]?[0-9]+'
                THEN try_cast(trim(qty, ' ') AS INTEGER) END AS qty,
           CASE WHEN trim(sale_price, ' ') SIMILAR TO '[+-]?[0-9]+([.][0-9]+)?'
                THEN try_cast(trim(sale_price, ' ') AS DECIMAL(12, 2)) END AS sale_price
    FROM incoming_sales
), checked AS (
    SELECT *, sale_dt IS NOT NULL AND qty > 0 AND sale_price BETWEEN 0 AND 9999999999.99
              AND store_id IN (SELECT store_id FROM stores) AND product_id IN (SELECT product_id FROM products)
              AND (promo_id IS NULL OR promo_id IN (SELECT promo_id FROM promotions)) AS good
    FROM lines
), accepted AS (
    FROM checked QUALIFY bool_and(good IS TRUE) OVER (PARTITION BY batch_id)
)
SELECT line_id, batch_id,
       (SELECT ifnull(max(sale_id), 0) FROM store_sales) + row_number() OVER (ORDER BY batch_id, line_id) AS sale_id,
       sale_dt, store_id, product_id, qty, sale_price, promo_id
FROM accepted
