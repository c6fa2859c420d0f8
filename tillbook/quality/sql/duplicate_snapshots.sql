SELECT snapshot_dt, store_id, product_id, count(*) AS cnt
FROM inventory_snapshots
GROUP BY ALL
HAVING cnt > 1
