-- DuckDB divides decimals as doubles, so quotients are cut to thousandths in integers and then rounded.
WITH shelves AS (
    SELECT DISTINCT promo_id, store_id, product_id, start_dt, end_dt
    FROM store_sales JOIN promotions USING (promo_id)
    WHERE sale_dt BETWEEN start_dt AND end_dt
), lines AS (
    SELECT shelves.promo_id, store_id, product_id, qty, sale_price::DECIMAL(24, 2) * qty AS value,
           sale_dt >= start_dt AS during
    FROM shelves JOIN store_sales USING (store_id, product_id)
    WHERE sale_dt <= end_dt AND start_dt - sale_dt <= end_dt - start_dt + 1
), totals AS (
    SELECT promo_id, count(DISTINCT (store_id, product_id)) AS n_shelves,
           ifnull(sum(qty) FILTER (during), 0)::BIGINT AS units_during,
           ifnull(sum(value) FILTER (during), 0) AS revenue_during,
           ifnull(sum(qty) FILTER (NOT during), 0)::BIGINT AS units_before,
           ifnull(sum(value) FILTER (NOT during), 0) AS revenue_before
    FROM lines
    GROUP BY promo_id
)
SELECT *,
       round((((units_during - units_before) * 100)::HUGEINT * 100000
              // nullif((greatest(units_before, 0) * 100)::HUGEINT, 0))::DECIMAL(34, 0) * 0.001, 2) AS uplift_pct
FROM totals
