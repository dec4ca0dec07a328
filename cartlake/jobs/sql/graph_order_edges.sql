WITH lines AS (SELECT * FROM order_items JOIN shop_orders USING (order_id) SEMI JOIN products USING (product_id))
SELECT 'CONTAINS' AS edge_type, order_item_id AS edge_id, order_id AS source_id, product_id AS target_id,
       order_id, order_date, quantity
FROM lines
UNION ALL
SELECT 'PURCHASED', order_item_id, user_id, product_id, order_id, order_date, quantity
FROM lines JOIN shop_users USING (user_id)
UNION ALL
SELECT 'PLACED', order_id, user_id, order_id, order_id, order_date, NULL
FROM shop_orders JOIN shop_users USING (user_id)
