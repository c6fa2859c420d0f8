WITH checked_stores AS (
    SELECT *,
           CASE WHEN store_name IS NULL OR city IS NULL OR region IS NULL OR format IS NULL THEN 'null'
                WHEN length(store_name) > 100 OR length(city) > 80 OR length(region) > 80 OR length(format) > 30
                    THEN 'length'
           END AS reason
    FROM stores
), screened_products AS (
    SELECT *,
           CASE WHEN sku || product_name || category || brand || cost_price IS NULL THEN 'null'
                WHEN length(sku) > 40 OR length(product_name) > 120 OR length(category) > 60 OR length(brand) > 60
                    THEN 'length'
                WHEN cost_price < 0 THEN 'range'
           END AS fault
    FROM products
), checked_products AS (
    SELECT *, ifnull(fault, CASE WHEN rank() OVER rivals > 1 THEN 'duplicate' END) AS reason
    FROM screened_products
    WINDOW rivals AS (PARTITION BY fault, sku ORDER BY product_id)
), checked_promotions AS (
    SELECT *,
           CASE WHEN promo_name IS NULL OR start_dt IS NULL OR end_dt IS NULL OR discount_pct IS NULL THEN 'null'
                WHEN length(promo_name) > 120 THEN 'length'
                WHEN discount_pct NOT BETWEEN 0 AND 100 OR start_dt > end_dt THEN 'range'
           END AS reason
    FROM promotions
), loaded_stores AS (
    FROM checked_stores WHERE reason IS NULL
), loaded_products AS (
    FROM checked_products WHERE reason IS NULL
), checked_sales AS (
    SELECT DISTINCT *,
           CASE WHEN sale_dt IS NULL OR store_id IS NULL OR product_id IS NULL OR qty IS NULL OR sale_price IS NULL
                    THEN 'null'
                WHEN qty < 1 OR sale_price < 0 THEN 'range'
                WHEN store_id NOT IN (SELECT store_id FROM loaded_stores)
                  OR product_id NOT IN (SELECT product_id FROM loaded_products)
                  OR promo_id IS NOT NULL
                     AND promo_id NOT IN (SELECT promo_id FROM checked_promotions WHERE reason IS NULL)
                    THEN 'parent'
           END AS reason
    FROM store_sales
), loaded_sales AS (
    FROM checked_sales WHERE reason IS NULL
), lines AS (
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
              AND store_id IN (SELECT store_id FROM loaded_stores)
              AND product_id IN (SELECT product_id FROM loaded_products)
              AND (promo_id IS NULL OR promo_id IN (SELECT promo_id FROM checked_promotions WHERE reason IS NULL))
              AS good
    FROM lines
), accepted AS (
    FROM checked QUALIFY bool_and(good IS TRUE) OVER (PARTITION BY batch_id)
), grown AS (
    SELECT sale_dt, store_id, product_id, qty, sale_price, false AS is_new FROM loaded_sales
    UNION ALL
    SELECT sale_dt, store_id, product_id, qty, sale_price, true FROM accepted
)
SELECT sale_dt, store_id, count(*) FILTER (is_new) AS new_rows, sum(qty)::BIGINT AS total_qty,
       sum(sale_price::DECIMAL(24, 2) * qty) AS revenue,
       sum((sale_price::DECIMAL(24, 2) - cost_price) * qty) AS gross_profit
FROM grown JOIN loaded_products USING (product_id)
GROUP BY ALL
