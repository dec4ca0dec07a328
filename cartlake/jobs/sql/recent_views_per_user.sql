WITH latest AS (
    SELECT user_id, product_id, event_time AS last_viewed, payload.category
    FROM {{_views}}
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND event_time >= TIMESTAMPTZ '2025-09-01 00:00:00Z'
    QUALIFY row_number() OVER (PARTITION BY user_id, product_id ORDER BY event_time DESC, event_id DESC) = 1
)
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY last_viewed DESC, product_id))::INT AS view_rank,
       product_id, last_viewed, category
FROM latest
QUALIFY view_rank <= 5
