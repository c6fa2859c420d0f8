WITH pairs AS (
    SELECT *
    FROM store_sales
    JOIN (SELECT * RENAME (snapshot_dt AS sale_dt) FROM inventory_snapshots) USING (sale_dt, store_id, product_id)
)
SELECT city, sku, product_name, sum(qty)::BIGINT AS sold_qty, max(stock_qty) AS current_stock
FROM pairs JOIN stores USING (store_id) JOIN products USING (product_id)
GROUP BY ALL
HAVING sold_qty >= 8 AND current_stock <= 15
