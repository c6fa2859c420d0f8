SELECT *, count(*) OVER same_sale - 1 AS n_removed
FROM store_sales
WINDOW same_sale AS (PARTITION BY sale_dt, store_id, product_id, sale_price, promo_id)
QUALIFY row_number() OVER (same_sale ORDER BY sale_id) = 1
