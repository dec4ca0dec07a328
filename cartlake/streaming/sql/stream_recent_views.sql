WITH views AS (
    SELECT user_id, product_id, event_time,
           lead(event_time, 1, TIMESTAMPTZ '2026-03-01 00:00:00Z') OVER (PARTITION BY user_id ORDER BY event_time)
               > event_time + INTERVAL 168 HOURS AS then_emptied
    FROM {{_views}}
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND event_time IS NOT NULL
), kept AS (
    SELECT * FROM views QUALIFY NOT bool_or(then_emptied) OVER (PARTITION BY user_id ORDER BY event_time DESC)
)
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY max(event_time) DESC, product_id))::INT AS view_rank,
       product_id, max(event_time) AS last_viewed
FROM kept
GROUP BY user_id, product_id
QUALIFY view_rank <= 5
