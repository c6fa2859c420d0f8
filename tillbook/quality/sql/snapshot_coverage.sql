WITH sold AS (
    SELECT sale_dt AS day, store_id, product_id, ifnull(sum(qty), 0) AS units
    FROM store_sales
    WHERE COLUMNS('sale_dt|store_id|product_id') IS NOT NULL
    GROUP BY ALL
), counts AS (
    SELECT snapshot_dt AS day, store_id, product_id, count(*) AS n_counts FROM inventory_snapshots GROUP BY ALL
)
SELECT date_trunc('month', day)::DATE AS month_dt, store_id, count(*) AS selling_days,
       count(*) FILTER (n_counts IS NULL) AS days_uncounted, count(*) FILTER (n_counts > 1) AS days_recounted,
       sum(units)::BIGINT AS units_sold, sum(if(n_counts IS NULL, units, 0))::BIGINT AS units_uncounted
FROM sold LEFT JOIN counts USING (day, store_id, product_id)
GROUP BY ALL
