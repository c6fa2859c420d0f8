WITH faults (table_name, rule, id) AS (
    SELECT 'products', 'cost_price', product_id FROM products WHERE cost_price < 0
    UNION ALL SELECT 'promotions', 'discount_pct', promo_id FROM promotions
        WHERE discount_pct < 0 OR discount_pct > 100
    UNION ALL SELECT 'promotions', 'date_order', promo_id FROM promotions WHERE start_dt > end_dt
    UNION ALL SELECT 'store_sales', 'qty', sale_id FROM store_sales WHERE qty < 1
    UNION ALL SELECT 'store_sales', 'sale_price', sale_id FROM store_sales WHERE sale_price < 0
    UNION ALL SELECT 'inventory_snapshots', 'stock_qty', snapshot_id FROM inventory_snapshots
        WHERE stock_qty < 0
)
SELECT table_name, rule, id::VARCHAR AS row_key, count(*) AS n_rows FROM faults GROUP BY ALL
