WITH latest AS (
    FROM inventory_snapshots
    WHERE COLUMNS(*) IS NOT NULL AND snapshot_dt BETWEEN DATE '2026-03-25' AND DATE '2026-03-31'
    QUALIFY row_number() OVER (PARTITION BY store_id, product_id ORDER BY snapshot_dt DESC, stock_qty DESC) = 1
), shelves AS (
    SELECT product_id, store_id,
           greatest(max(stock_qty) - ifnull(sum(qty) FILTER (sale_dt BETWEEN snapshot_dt AND DATE '2026-03-31'), 0), 0)
               AS on_hand
    FROM latest JOIN stores USING (store_id) JOIN products USING (product_id)
    LEFT JOIN store_sales USING (store_id, product_id)
    GROUP BY ALL
), carried AS (
    SELECT store_id, product_id, true AS was_carried FROM store_sales WHERE sale_dt <= DATE '2026-03-31'
    UNION
    SELECT store_id, product_id, true FROM inventory_snapshots WHERE snapshot_dt <= DATE '2026-03-31'
), held_styles AS (
    SELECT DISTINCT store_id, product_name, category, brand
    FROM shelves JOIN products USING (product_id)
    WHERE on_hand > 0
)
SELECT store_id, product_name, category, brand, count(*) AS n_sizes,
       count(*) FILTER (on_hand > 0) AS sizes_held,
       count(*) FILTER (on_hand = 0) AS sizes_sold_out,
       count(*) FILTER (on_hand IS NULL AND was_carried) AS sizes_uncounted,
       count(*) FILTER (was_carried IS NULL) AS sizes_never_carried,
       sum(on_hand)::BIGINT AS stock_units, sum(cost_price::DECIMAL(19, 2) * on_hand::BIGINT) AS stock_value
FROM held_styles JOIN products USING (product_name, category, brand)
LEFT JOIN shelves USING (store_id, product_id) LEFT JOIN carried USING (store_id, product_id)
WHERE product_id IN (SELECT product_id FROM shelves)
GROUP BY ALL HAVING sizes_sold_out + sizes_never_carried > 0
