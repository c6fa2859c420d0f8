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
), usual AS (
    SELECT product_id, quantile_disc(sale_price, 0.5) AS usual_price FROM store_sales WHERE sale_price > 0 GROUP BY ALL
), lines AS (
    SELECT promo_id, qty, sale_price, sale_price > 8 * usual_price OR 8 * sale_price < usual_price AS mistyped,
           if(mistyped, NULL, regular_price) AS regular_price
    FROM paid JOIN usual USING (product_id) ASOF LEFT JOIN regular USING (store_id, product_id, sale_dt)
), totals AS (
    SELECT promo_id, count(*) AS sales_rows, count(*) FILTER (mistyped) AS mistyped_rows,
           count(regular_price) AS compared_rows,
           sum(regular_price::DECIMAL(24, 2) * qty) AS regular_value,
           sum((regular_price::DECIMAL(24, 2) - sale_price) * qty) AS discount_given,
           (regular_value * 100)::HUGEINT AS whole, (discount_given * 100)::HUGEINT AS part
    FROM lines
    GROUP BY promo_id
)
SELECT promo_id, promo_name, discount_pct, sales_rows, mistyped_rows, compared_rows, regular_value, discount_given,
       (sign(part) * ((20000 * abs(part) + whole) // (2 * whole)))::DECIMAL(35, 0) * 0.01 AS realized_pct
FROM promotions JOIN totals USING (promo_id)
