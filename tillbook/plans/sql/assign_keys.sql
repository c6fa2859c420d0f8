SELECT sale_id,
       row_number() OVER (ORDER BY sale_dt NULLS LAST, store_id NULLS LAST, product_id NULLS LAST, sale_id)
           AS new_sale_id
FROM (SELECT DISTINCT * FROM store_sales)
