WITH RECURSIVE lines AS (
    SELECT * EXCLUDE (cost_price),
           CASE WHEN trim(cost_price, ' ') SIMILAR TO '[+-]?[0-9]+([.][0-9]+)?'
                THEN try_cast(trim(cost_price, ' ') AS DECIMAL(12, 2)) END AS cost_price
    FROM incoming_products
), checked AS (
    SELECT *, length(sku) <= 40 AND length(product_name) <= 120 AND length(category) <= 60 AND length(brand) <= 60
              AND cost_price BETWEEN 0 AND 9999999999.99 AS good
    FROM lines
), claims AS (
    SELECT *, count(*) OVER (PARTITION BY batch_id, sku) = 1
              AND sku NOT IN (SELECT sku FROM products WHERE sku IS NOT NULL) AS fresh
    FROM checked
), contenders AS (
    FROM claims QUALIFY bool_and((good AND fresh) IS TRUE) OVER (PARTITION BY batch_id)
), rivalries AS (
    SELECT later.batch_id, list(DISTINCT earlier.batch_id) AS rivals,
           row_number() OVER (ORDER BY later.batch_id) AS turn
    FROM contenders later JOIN contenders earlier ON earlier.sku = later.sku AND earlier.batch_id < later.batch_id
    GROUP BY later.batch_id
), turns (turn, losers) AS (
    -- The batches with earlier rivals take their turns one by one. Each loses unless all its rivals lost.
    SELECT 0::BIGINT, []::BIGINT[]
    UNION ALL
    SELECT r.turn, if(list_has_all(losers, rivals), losers, list_append(losers, batch_id))
    FROM turns JOIN rivalries r ON r.turn = turns.turn + 1
), accepted AS (
    FROM contenders WHERE batch_id NOT IN (SELECT unnest(arg_max(losers, turn)) FROM turns)
)
SELECT line_id, batch_id,
       (SELECT ifnull(max(product_id), 0) FROM products) + row_number() OVER (ORDER BY batch_id, line_id) AS product_id,
       sku, product_name, category, brand, cost_price
FROM accepted
