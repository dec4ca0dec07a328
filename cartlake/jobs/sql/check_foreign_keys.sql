WITH existing(parent, value) AS (
    SELECT 'category', category_id::VARCHAR FROM categories
    UNION ALL SELECT 'user', user_id FROM shop_users
    UNION ALL SELECT 'address', unnest(addresses).address_id FROM shop_users
    UNION ALL SELECT 'product', product_id FROM products
    UNION ALL SELECT 'session', session_id FROM user_sessions
    UNION ALL SELECT 'cart', cart_id FROM carts
    UNION ALL SELECT 'order', order_id FROM shop_orders
    UNION ALL SELECT 'line', order_item_id FROM order_items
), used(table_name, column_name, parent, value) AS (
    SELECT 'categories', 'parent_category_id', 'category', parent_category_id::VARCHAR FROM categories
    UNION ALL SELECT 'products', 'category_id', 'category', category_id FROM products
    UNION ALL SELECT 'user_sessions', 'user_id', 'user', user_id FROM user_sessions
    UNION ALL SELECT 'user_sessions', 'restored_from_session_id', 'session', restored_from_session_id FROM user_sessions
    UNION ALL SELECT 'carts', 'user_id', 'user', user_id FROM carts
    UNION ALL SELECT 'carts', 'session_id', 'session', session_id FROM carts
    UNION ALL SELECT 'cart_items', 'cart_id', 'cart', cart_id FROM cart_items
    UNION ALL SELECT 'cart_items', 'product_id', 'product', product_id FROM cart_items
    UNION ALL SELECT 'shop_orders', 'user_id', 'user', user_id FROM shop_orders
    UNION ALL SELECT 'shop_orders', 'shipping_address_id', 'address', shipping_address_id FROM shop_orders
    UNION ALL SELECT 'shop_orders', 'billing_address_id', 'address', unnest(payments).billing_address_id
              FROM shop_orders
    UNION ALL SELECT 'order_items', 'order_id', 'order', order_id FROM order_items
    UNION ALL SELECT 'order_items', 'product_id', 'product', product_id FROM order_items
    UNION ALL SELECT 'return_items', 'order_id', 'order', order_id FROM return_items
    UNION ALL SELECT 'return_items', 'user_id', 'user', user_id FROM return_items
    UNION ALL SELECT 'return_items', 'order_item_id', 'line', order_item_id FROM return_items
    UNION ALL SELECT 'return_items', 'product_id', 'product', product_id FROM return_items
)
SELECT table_name, column_name, value AS missing_value, count(*) AS orphan_rows
FROM used ANTI JOIN existing USING (parent, value)
WHERE value IS NOT NULL
GROUP BY ALL
