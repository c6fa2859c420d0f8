WITH limits (name, max_length) AS (
    VALUES ('store_name', 100), ('city', 80), ('region', 80), ('format', 30), ('sku', 40), ('product_name', 120),
           ('category', 60), ('brand', 60), ('promo_name', 120)
), cells (table_name, id, name, value) AS (
    SELECT 'stores', store_id, name, value FROM (UNPIVOT stores ON store_name, city, region, format)
    UNION ALL
    SELECT 'products', product_id, name, value FROM (UNPIVOT products ON sku, product_name, category, brand)
    UNION ALL
    SELECT 'promotions', promo_id, name, value FROM (UNPIVOT promotions ON promo_name)
    UNION ALL
    SELECT 'incoming_sales', line_id, name, value FROM (UNPIVOT incoming_sales ON sale_dt, qty, sale_price)
    UNION ALL
    SELECT 'incoming_snapshots', line_id, name, value FROM (UNPIVOT incoming_snapshots ON snapshot_dt, stock_qty)
    UNION ALL
    SELECT 'incoming_products', line_id, name, value
    FROM (UNPIVOT incoming_products ON sku, product_name, category, brand, cost_price)
), checked AS (
    SELECT table_name, id, name, trim(value, ' ') AS bare,
           CASE WHEN length(value) > max_length THEN 'too_long'
                WHEN name LIKE '%dt' THEN
                    CASE WHEN bare NOT SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}' OR bare < '0001'
                           OR try_cast(bare AS DATE) IS NULL THEN 'malformed' END
                WHEN name LIKE '%qty' THEN
                    CASE WHEN bare NOT SIMILAR TO '[+-]?[0-9]+' THEN 'malformed'
                         WHEN try_cast(bare AS INTEGER) IS NULL THEN 'overflow' END
                WHEN name LIKE '%price' THEN
                    CASE WHEN bare NOT SIMILAR TO '[+-]?[0-9]+([.][0-9]+)?' THEN 'malformed'
                         WHEN ifnull(abs(try_cast(bare AS DECIMAL(30, 2))) >= 10000000000, true) THEN 'overflow' END
           END AS fault
    FROM cells LEFT JOIN limits USING (name)
)
SELECT table_name, name || ':' || fault AS rule, id::VARCHAR AS row_key, 1::BIGINT AS n_rows
FROM checked
WHERE fault IS NOT NULL
