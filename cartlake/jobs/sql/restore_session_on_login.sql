WITH logins AS (
    SELECT *, lag(s) OVER (PARTITION BY user_id ORDER BY created_at, session_id) AS previous
    FROM user_sessions s
    WHERE created_at IS NOT NULL
)
SELECT session_id, user_id, device_type, previous.session_id AS previous_session_id,
       CASE WHEN previous.session_id IS NULL THEN 'none'
            WHEN previous.expires_at > created_at AND previous.status <> 'revoked' THEN 'cache'
            ELSE 'durable' END AS restore_source,
       coalesce(device_type <> previous.device_type, false) AS device_changed,
       (SELECT cart_id FROM carts c
        WHERE c.user_id = logins.user_id AND c.is_active AND c.created_at < logins.created_at
        ORDER BY c.created_at DESC, cart_id DESC LIMIT 1) AS cart_id
FROM logins
