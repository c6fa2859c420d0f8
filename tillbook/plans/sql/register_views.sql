SELECT 'vw_daily_store_sales' AS view_name, count(DISTINCT (sale_dt, store_id)) AS n_rows,
       sum(qty)::BIGINT AS total_units
FROM store_sales JOIN stores USING (store_id) JOIN products USING (product_id)
UNION ALL
SELECT 'vw_promo_effectiveness', count(DISTINCT ifnull(promo_name, 'Без промо')), sum(qty)::BIGINT
FROM store_sales LEFT JOIN promotions USING (promo_id)
UNION ALL
SELECT 'vw_low_stock_products', count(*), sum(stock_qty)::BIGINT
FROM inventory_snapshots JOIN stores USING (store_id) JOIN products USING (product_id)
WHERE stock_qty <= 10
