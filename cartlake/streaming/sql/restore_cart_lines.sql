WITH cached_users AS (
    SELECT user_id FROM {{stream_live_session_records}}
), live AS (
    SELECT * FROM {{_numbered_sessions}} QUALIFY session_no = max(session_no) OVER (PARTITION BY user_id)
), newest_carts AS (
    SELECT user_id, cart_id
    FROM carts
    WHERE is_active AND created_at < TIMESTAMPTZ '2026-03-01 00:00:00Z'
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC, cart_id DESC) = 1
), lines AS (
    SELECT user_id, product_id, 'cache' AS restore_source, NULL::BIGINT AS cart_id,
           list_reduce([0] || list(if(event_type = 'add_to_cart', 1, -1) ORDER BY step),
                       lambda held, change: greatest(held + change, 0))::BIGINT AS quantity
    FROM live SEMI JOIN cached_users USING (user_id)
    WHERE event_type IN ('add_to_cart', 'remove_from_cart')
    GROUP BY user_id, product_id
    UNION ALL
    SELECT user_id, product_id, 'durable', cart_id, sum(quantity)::BIGINT
    FROM newest_carts JOIN cart_items USING (cart_id) ANTI JOIN cached_users USING (user_id)
    GROUP BY user_id, product_id, cart_id
)
SELECT user_id, product_id, restore_source, cart_id, product_name, quantity, base_price AS unit_price,
       (quantity * base_price)::DECIMAL(38, 2) AS line_total, sum(line_total) OVER (PARTITION BY user_id) AS cart_total
FROM lines JOIN products USING (product_id) SEMI JOIN shop_users USING (user_id)
WHERE quantity > 0
