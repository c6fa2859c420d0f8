WITH lines AS (
    SELECT line_id, batch_id, store_id, product_id,
           CASE WHEN trim(snapshot_dt, ' ') SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}' AND trim(snapshot_dt, ' ') >= '0001'
                THEN try_cast(trim(snapshot_dt, ' ') AS DATE) END AS snapshot_dt,
           CASE WHEN trim(stock_qty, ' ') SIMILAR TO '[+-]?[0-9]+'
                THEN try_cast(trim(stock_qty, ' ') AS INTEGER) END AS stock_qty
    FROM incoming_snapshots
), checked AS (
    SELECT *, snapshot_dt IS NOT NULL AND stock_qty >= 0
              AND store_id IN (SELECT store_id FROM stores) AND product_id IN (SELECT product_id FROM products) AS good
    FROM lines
), arriving AS (
    SELECT snapshot_dt, store_id, product_id, arg_max(stock_qty, line_id) AS new_qty
    FROM checked
    WHERE good
    GROUP BY ALL
), starting AS (
    SELECT snapshot_dt, store_id, product_id, arg_max(stock_qty, snapshot_id) AS old_qty
    FROM inventory_snapshots JOIN stores USING (store_id) JOIN products USING (product_id)
    WHERE snapshot_dt IS NOT NULL AND stock_qty >= 0
    GROUP BY ALL
)
SELECT snapshot_dt, store_id, product_id, ifnull(new_qty, old_qty) AS stock_qty,
       CASE WHEN old_qty IS NULL THEN 'inserted' WHEN new_qty != old_qty THEN 'updated' ELSE 'unchanged' END AS action
FROM starting FULL JOIN arriving USING (snapshot_dt, store_id, product_id)
