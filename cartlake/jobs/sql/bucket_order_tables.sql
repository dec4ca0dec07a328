SELECT order_id, user_id, count(*) AS line_count, sum(quantity)::BIGINT AS units
FROM shop_orders JOIN order_items USING (order_id)
GROUP BY ALL
