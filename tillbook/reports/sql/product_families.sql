WITH RECURSIVE plain AS (
    SELECT product_id, nullif(trim(lower(nfc_normalize(COLUMNS('sku|product_name|category|brand'))), ' '), '') AS '\0'
    FROM products
), links AS (
    SELECT a.product_id AS here, b.product_id AS there FROM plain a JOIN plain b USING (sku)
    UNION
    SELECT a.product_id, b.product_id FROM plain a JOIN plain b USING (product_name, category, brand)
), reached AS (
    SELECT product_id, product_id AS here FROM products
    UNION
    SELECT product_id, there FROM reached JOIN links USING (here)
), sold AS (
    SELECT product_id AS here, sum(sale_price::DECIMAL(24, 2) * qty) AS revenue FROM store_sales GROUP BY ALL
)
SELECT product_id, min(here) AS family_id, count(*) AS family_size, ifnull(sum(revenue), 0) AS family_revenue
FROM reached LEFT JOIN sold USING (here)
GROUP BY product_id
