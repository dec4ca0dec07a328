SELECT user_id, product_id, count(*) AS line_count
FROM shop_orders JOIN order_items USING (order_id) JOIN shop_users USING (user_id) JOIN products USING (product_id)
GROUP BY ALL
