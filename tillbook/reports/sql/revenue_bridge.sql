WITH months AS (
    SELECT date_trunc('month', sale_dt)::DATE AS month_dt, product_id,
           sum(qty) AS units, sum((sale_price * 100)::HUGEINT * qty) AS cents
    FROM store_sales
    WHERE sale_dt IS NOT NULL AND store_id IS NOT NULL AND qty > 0 AND sale_price > 0
    GROUP BY ALL
), earlier AS (
    SELECT (month_dt + INTERVAL 1 MONTH)::DATE AS month_dt, product_id, units AS old_units, cents AS old_cents
    FROM months
), pairs AS (
    SELECT month_dt, product_id, cents::DECIMAL(35, 0) * 0.01 AS takings, old_cents::DECIMAL(35, 0) * 0.01 AS old,
           ((2 * units * old_cents + old_units) // (2 * old_units))::DECIMAL(35, 0) * 0.01 AS at_old_price
    FROM months FULL JOIN earlier USING (month_dt, product_id)
)
SELECT month_dt, category,
       coalesce(sum(old), 0) AS prev_revenue,
       coalesce(sum(at_old_price - old), 0) AS volume_effect,
       coalesce(sum(takings - at_old_price), 0) AS price_effect,
       coalesce(sum(takings) FILTER (old IS NULL), 0) AS new_products,
       coalesce(-sum(old) FILTER (takings IS NULL), 0) AS dropped_products,
       coalesce(sum(takings), 0) AS revenue
FROM pairs JOIN products USING (product_id)
WHERE month_dt <= (SELECT max(month_dt) FROM months SEMI JOIN products USING (product_id))
GROUP BY ALL
