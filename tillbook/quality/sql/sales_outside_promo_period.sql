SELECT promo_id, promo_name, count(sale_dt) AS sales_rows,
       count(*) FILTER (sale_dt < start_dt) AS rows_before,
       count(*) FILTER (sale_dt > end_dt) AS rows_after,
       ifnull(sum(sale_price::DECIMAL(24, 2) * qty) FILTER (sale_dt NOT BETWEEN start_dt AND end_dt), 0)
           AS revenue_outside
FROM promotions LEFT JOIN store_sales USING (promo_id)
WHERE start_dt <= end_dt
GROUP BY promo_id, promo_name
