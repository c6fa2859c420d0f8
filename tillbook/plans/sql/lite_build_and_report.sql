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
                WHEN discount_pct NOT BETWEEN 0 AND 100 THEN 'range'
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
), screened_snapshots AS (
    SELECT DISTINCT *,
           CASE WHEN snapshot_dt IS NULL OR store_id IS NULL OR product_id IS NULL OR stock_qty IS NULL THEN 'null'
                WHEN stock_qty < 0 THEN 'range'
                WHEN store_id NOT IN (SELECT store_id FROM loaded_stores)
                  OR product_id NOT IN (SELECT product_id FROM loaded_products) THEN 'parent'
           END AS fault
    FROM inventory_snapshots
)
SELECT city, sku, product_name, sum(qty)::BIGINT AS sold_qty, max(stock_qty) AS current_stock
FROM checked_sales JOIN screened_snapshots USING (store_id, product_id)
JOIN loaded_stores USING (store_id) JOIN loaded_products USING (product_id)
WHERE sale_dt = snapshot_dt AND checked_sales.reason IS NULL AND screened_snapshots.fault IS NULL
GROUP BY ALL
HAVING sold_qty >= 8 AND current_stock <= 15
