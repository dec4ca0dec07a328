SELECT cart_id, c.user_id, c.device_type, count(*) AS item_count,
       sum(i.quantity * p.base_price::DECIMAL(28, 2)) AS total_amount, c.created_at, c.is_active
FROM carts c JOIN cart_items i USING (cart_id) JOIN products p USING (product_id)
GROUP BY ALL
ORDER BY c.created_at DESC NULLS LAST, cart_id
