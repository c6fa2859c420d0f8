WITH cells (table_name, id, column_name, spelling) AS (
    SELECT 'stores', store_id, name, value FROM (UNPIVOT stores ON store_name, city, region, format)
    UNION ALL
    SELECT 'products', product_id, name, value FROM (UNPIVOT products ON sku, product_name, category, brand)
    UNION ALL
    SELECT 'promotions', promo_id, name, value FROM (UNPIVOT promotions ON promo_name)
), spellings AS (
    SELECT table_name, column_name, spelling, trim(lower(nfc_normalize(spelling)), ' ') AS plain,
           count(*) AS n_rows, min(id) AS first_id
    FROM cells
    GROUP BY ALL
)
SELECT table_name, column_name, spelling,
       first_value(spelling) OVER (PARTITION BY table_name, column_name, plain ORDER BY n_rows DESC, first_id)
           AS usual_spelling,
       n_rows, first_id
FROM spellings
WHERE plain != ''
QUALIFY spelling != usual_spelling
