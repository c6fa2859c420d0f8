SELECT p.*,
       (SELECT count(*) FROM store_sales WHERE product_id = p.product_id) AS sales_rows,
       (SELECT count(*) FROM inventory_snapshots WHERE product_id = p.product_id) AS snapshot_rows,
       (SELECT sum(sale_price::DECIMAL(24, 2) * qty) FROM store_sales WHERE product_id = p.product_id) AS revenue,
       (SELECT max(sale_dt) FROM store_sales WHERE product_id = p.product_id) AS last_sale_dt
FROM products p
