SELECT product_id, product_name, base_price, stock_quantity, description
FROM {{_shelved_products}}
WHERE lower(category_name) = 'fashion'
