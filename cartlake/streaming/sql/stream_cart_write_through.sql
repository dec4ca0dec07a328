WITH targets AS (
    SELECT user_id, cart_id::VARCHAR AS cart_key
    FROM carts
    WHERE is_active
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC NULLS LAST, cart_id DESC) = 1
), touched AS (
    SELECT DISTINCT coalesce(cart_key, 'new:' || user_id) AS cart_key, user_id, product_id
    FROM user_events
    SEMI JOIN shop_users USING (user_id)
    SEMI JOIN products USING (product_id)
    LEFT JOIN targets USING (user_id)
    WHERE event_type IN ('add_to_cart', 'remove_from_cart') AND event_time IS NOT NULL
), lines AS (
    SELECT cart_key, user_id, product_id, quantity, true AS is_live
    FROM touched JOIN {{stream_cart_state}} USING (user_id, product_id)
    UNION ALL
    SELECT cart_key, user_id, product_id, quantity, false
    FROM (SELECT cart_id::VARCHAR AS cart_key, * FROM carts JOIN cart_items USING (cart_id))
    ANTI JOIN touched USING (cart_key, product_id)
)
SELECT cart_key, user_id, count(*) AS item_count,
       sum(quantity::INT * base_price::DECIMAL(28, 2)) AS total_amount, count(*) FILTER (is_live) AS live_lines
FROM lines JOIN products USING (product_id)
GROUP BY ALL
