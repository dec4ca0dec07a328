SELECT 'Product' AS label, product_id::VARCHAR AS source_key, '' AS target_key, product_name AS node_name,
       base_price AS price, NULL::BIGINT AS line_count
FROM products
UNION ALL SELECT 'User', user_id::VARCHAR, '', first_name, NULL, NULL FROM shop_users
UNION ALL SELECT 'Category', category_name, '', category_name, NULL, NULL FROM categories GROUP BY category_name
UNION ALL SELECT 'BELONGS_TO', product_id::VARCHAR, category_name, NULL, NULL, NULL FROM {{_shelved_products}}
UNION ALL SELECT 'PURCHASED', user_id::VARCHAR, product_id::VARCHAR, NULL, NULL, line_count FROM {{_purchases}}
