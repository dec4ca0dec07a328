SELECT u.user_id, u.username, count(o.order_id) AS total_orders,
       (DATE '2026-03-01' - (max(o.order_date) AT TIME ZONE 'UTC')::DATE)::INT AS days_since_last_purchase
FROM shop_users u LEFT JOIN shop_orders o ON o.user_id = u.user_id AND o.status <> 'cancelled'
GROUP BY ALL
ORDER BY days_since_last_purchase NULLS LAST, u.user_id
