WITH live AS (
    SELECT * FROM {{_numbered_sessions}} QUALIFY session_no = max(session_no) OVER (PARTITION BY user_id)
), shoppers AS (
    SELECT user_id, max(event_time) AS last_active_at,
           arg_max(device_type, step) FILTER (device_type IS NOT NULL) AS device_type
    FROM live
    GROUP BY user_id
    HAVING last_active_at >= TIMESTAMPTZ '2026-02-28 00:00:00Z'
), cart_lines AS (
    SELECT *, list_reduce([0] || changes, lambda held, change: greatest(held + change, 0)) AS units
    FROM (
        SELECT user_id, product_id, base_price, list(if(event_type = 'add_to_cart', 1, -1) ORDER BY step) AS changes
        FROM live JOIN products USING (product_id)
        WHERE event_type IN ('add_to_cart', 'remove_from_cart')
        GROUP BY user_id, product_id, base_price
    )
), latest_views AS (
    SELECT user_id, product_id, row_number() OVER (PARTITION BY user_id ORDER BY max(step) DESC) AS place
    FROM live
    WHERE event_type = 'page_view' AND product_id IS NOT NULL
    GROUP BY user_id, product_id
)
SELECT *,
       (SELECT coalesce(sum(units), 0)::BIGINT FROM cart_lines WHERE user_id = s.user_id) AS cart_units,
       (SELECT coalesce(sum(units * base_price), 0) FROM cart_lines WHERE user_id = s.user_id) AS cart_total,
       (SELECT coalesce(string_agg(product_id, ',' ORDER BY place), '') FROM latest_views
        WHERE user_id = s.user_id AND place <= 3) AS recently_viewed
FROM shoppers s
