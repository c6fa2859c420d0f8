WITH lines AS (
    SELECT * EXCLUDE (cost_price),
           CASE WHEN trim(cost_price, ' ') SIMILAR TO '[+-]?[0-9]+([.][0-9]+)?'
                THEN try_cast(trim(cost_price, ' ') AS DECIMAL(12, 2)) END AS cost_price
    FROM incoming_products
), checked AS (
    SELECT *, length(sku) <= 40 AND length(product_name) <= 120 AND length(category) <= 60 AND length(brand) <= 60
              AND cost_price BETWEEN 0 AND 9999999999.99 AS good
    FROM lines
), winners AS (
    FROM checked WHERE good QUALIFY line_id = max(line_id) OVER (PARTITION BY sku)
)
SELECT *, 'unchanged' AS action FROM products ANTI JOIN winners USING (sku)
UNION ALL
SELECT product_id, sku, w.product_name, w.category, w.brand, w.cost_price,
       if(w.product_name = p.product_name AND w.category = p.category AND w.brand = p.brand
          AND w.cost_price = p.cost_price, 'unchanged', 'updated')
FROM products p JOIN winners w USING (sku)
UNION ALL
SELECT (SELECT ifnull(max(product_id), 0) FROM products) + row_number() OVER (ORDER BY line_id),
       sku, product_name, category, brand, cost_price, 'inserted'
FROM winners ANTI JOIN products USING (sku)
