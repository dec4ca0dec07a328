WITH bought AS (
    SELECT user_id, count(*) AS orders, sum(total_amount) AS spent, max(order_date) AS last_order_date
    FROM shop_orders
    WHERE status <> 'cancelled'
    GROUP BY user_id
), views AS {{_views}}
SELECT user_id, coalesce(orders, 0) AS total_orders, coalesce(spent, 0) AS total_spent, last_order_date,
       (SELECT coalesce(sum(refund_amount), 0) FROM return_items WHERE user_id = u.user_id) AS total_refunded,
       (SELECT count(*) FROM carts WHERE user_id = u.user_id AND NOT converted_to_order) AS abandoned_carts,
       (SELECT count(DISTINCT device_type) FROM user_sessions WHERE user_id = u.user_id) AS device_count,
       (SELECT count(*) FROM views WHERE user_id = u.user_id) AS page_views,
       (SELECT payload.category AS category FROM views WHERE user_id = u.user_id AND category IS NOT NULL
        GROUP BY category ORDER BY count(*) DESC, category LIMIT 1) AS top_category
FROM shop_users u LEFT JOIN bought USING (user_id)
