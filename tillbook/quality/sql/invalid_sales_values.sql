FROM store_sales WHERE NOT (qty > 0 AND sale_price >= 0)
