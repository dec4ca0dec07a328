SELECT product_id, product_name, category_name, stock_quantity
FROM {{_shelved_products}}
WHERE stock_quantity < 5
ORDER BY stock_quantity, product_id
