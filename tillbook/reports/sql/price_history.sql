WITH paid AS (
    FROM store_sales
    WHERE sale_dt IS NOT NULL AND store_id IS NOT NULL AND product_id IS NOT NULL AND qty > 0 AND sale_price > 0
), agreed AS (
    SELECT store_id, product_id, sale_dt, any_value(sale_price) AS regular_price
    FROM paid WHERE promo_id IS NULL
    GROUP BY ALL HAVING count(DISTINCT sale_price) = 1
), regular AS (
    FROM agreed
    WINDOW shelf AS (PARTITION BY store_id, product_id ORDER BY sale_dt)
    QUALIFY regular_price IN (lag(regular_price) OVER shelf, lead(regular_price) OVER shelf)
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY store_id, product_id ORDER BY sale_dt)
              - row_number() OVER (PARTITION BY store_id, product_id, regular_price ORDER BY sale_dt) AS run
    FROM regular
), periods AS (
    SELECT store_id, product_id, regular_price, min(sale_dt) AS valid_from
    FROM numbered GROUP BY store_id, product_id, regular_price, run
), changes AS (
    SELECT *, lead(valid_from) OVER shelf - 1 AS valid_to,
           (lag(regular_price) OVER shelf * 100)::HUGEINT AS old_cents,
           (regular_price * 100)::HUGEINT - old_cents AS step
    FROM periods
    WINDOW shelf AS (PARTITION BY store_id, product_id ORDER BY valid_from)
)
SELECT store_id, product_id, valid_from, valid_to, regular_price,
       (sign(step) * ((20000 * abs(step) + old_cents) // (2 * old_cents)))::DECIMAL(35, 0) * 0.01 AS change_pct
FROM changes
