WITH offers AS (
    SELECT line_id, sku,
           CASE WHEN trim(cost_price, ' ') SIMILAR TO '[+-]?[0-9]+([.][0-9]+)?'
                THEN try_cast(trim(cost_price, ' ') AS DECIMAL(12, 2)) END AS new_cost
    FROM incoming_products
), new_costs AS (
    SELECT sku, arg_max(new_cost, line_id) AS new_cost
    FROM offers
    WHERE new_cost BETWEEN 0 AND 9999999999.99
    GROUP BY sku
), profits AS (
    SELECT date_trunc('month', sale_dt)::DATE AS month_dt, category,
           sum((sale_price::DECIMAL(24, 2) - cost_price) * qty) AS profit_before,
           sum((sale_price::DECIMAL(24, 2) - ifnull(new_cost, cost_price)) * qty) AS profit_after
    FROM store_sales JOIN stores USING (store_id) JOIN products USING (product_id) LEFT JOIN new_costs USING (sku)
    GROUP BY ALL
)
SELECT *, profit_after - profit_before AS profit_change FROM profits
