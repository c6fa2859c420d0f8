WITH RECURSIVE lines AS (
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
), claims AS (
    SELECT *, concat_ws('|', snapshot_dt, store_id, product_id) AS claim,
           count(*) OVER (PARTITION BY batch_id, claim) = 1
           AND claim NOT IN (SELECT concat_ws('|', snapshot_dt, store_id, product_id) FROM inventory_snapshots) AS fresh
    FROM checked
), contenders AS (
    FROM claims QUALIFY bool_and((good AND fresh) IS TRUE) OVER (PARTITION BY batch_id)
), rivalries AS (
    SELECT later.batch_id, list(DISTINCT earlier.batch_id) AS rivals,
           row_number() OVER (ORDER BY later.batch_id) AS turn
    FROM contenders later JOIN contenders earlier ON earlier.claim = later.claim AND earlier.batch_id < later.batch_id
    GROUP BY later.batch_id
), turns (turn, losers) AS (
    -- The batches with earlier rivals take their turns one by one. Each loses unless all its rivals lost.
    SELECT 0::BIGINT, []::BIGINT[]
    UNION ALL
    SELECT r.turn, if(list_has_all(losers, rivals), losers, list_append(losers, batch_id))
    FROM turns JOIN rivalries r ON r.turn = turns.turn + 1
), accepted AS (
    FROM contenders WHERE batch_id NOT IN (SELECT unnest(arg_max(losers, turn)) FROM turns)
), keyed AS (
    SELECT line_id, (SELECT ifnull(max(snapshot_id), 0) FROM inventory_snapshots)
                    + row_number() OVER (ORDER BY batch_id, line_id) AS snapshot_id
    FROM accepted
)
SELECT batch_id, count(*) AS n_lines,
       CASE WHEN NOT bool_and(good IS TRUE) THEN 'invalid' WHEN count(snapshot_id) = 0 THEN 'conflict'
            ELSE 'appended' END AS status,
       min(snapshot_id) AS first_snapshot_id
FROM checked LEFT JOIN keyed USING (line_id)
GROUP BY batch_id
