WITH latest AS (
    FROM inventory_snapshots
    WHERE COLUMNS(*) IS NOT NULL AND snapshot_dt BETWEEN DATE '2026-03-25' AND DATE '2026-03-31'
    QUALIFY row_number() OVER (PARTITION BY store_id, product_id ORDER BY snapshot_dt DESC, stock_qty DESC) = 1
), shelves AS (
    SELECT region, product_id, store_id,
           greatest(max(stock_qty) - ifnull(sum(qty) FILTER (sale_dt BETWEEN snapshot_dt AND DATE '2026-03-31'), 0), 0)
               AS on_hand,
           greatest(sum(qty) FILTER (sale_dt BETWEEN DATE '2026-03-04' AND DATE '2026-03-31'), 0) AS sold
    FROM latest JOIN stores USING (store_id) JOIN products USING (product_id)
    LEFT JOIN store_sales USING (store_id, product_id)
    GROUP BY ALL
), needs AS (
    SELECT *, (sold + 1) // 2 - on_hand AS units,
           sum(units) OVER (PARTITION BY region, product_id ORDER BY units DESC, store_id) AS upto
    FROM shelves
    WHERE units > 0
), surpluses AS (
    SELECT region, product_id, store_id, on_hand - sold AS units
    FROM shelves
    WHERE on_hand > sold AND region IS NOT NULL
    UNION
    -- The supplier comes last and has no limit.
    SELECT region, product_id, NULL, 1e30::HUGEINT FROM shelves
), offers AS (
    SELECT *, sum(units) OVER (PARTITION BY region, product_id ORDER BY store_id IS NULL, units DESC, store_id) AS upto
    FROM surpluses
)
SELECT n.product_id, n.store_id AS to_store_id, o.store_id AS from_store_id,
       (least(n.upto, o.upto) - greatest(n.upto - n.units, o.upto - o.units))::BIGINT AS units
FROM needs n JOIN offers o ON o.product_id = n.product_id AND o.region IS NOT DISTINCT FROM n.region
WHERE o.upto > n.upto - n.units AND n.upto > o.upto - o.units
