SELECT 'shop_users' AS table_name, count(*) AS row_count FROM shop_users
UNION ALL SELECT 'categories', count(*) FROM categories
UNION ALL SELECT 'products', count(*) FROM products
UNION ALL SELECT 'product_catalog', count(*) FROM product_catalog
UNION ALL SELECT 'user_sessions', count(*) FROM user_sessions
UNION ALL SELECT 'carts', count(*) FROM carts
UNION ALL SELECT 'cart_items', count(*) FROM cart_items
UNION ALL SELECT 'shop_orders', count(*) FROM shop_orders
UNION ALL SELECT 'order_items', count(*) FROM order_items
UNION ALL SELECT 'return_items', count(*) FROM return_items
UNION ALL SELECT 'user_events', count(*) FROM user_events
