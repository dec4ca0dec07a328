SELECT i.*, o.user_id, o.order_date
FROM order_items i JOIN shop_orders o USING (order_id)
WHERE o.status <> 'cancelled'
