-- Each dated view of a user with the two products that they viewed next.
SELECT user_id, product_id, lead(product_id) OVER w AS next_id, lead(product_id, 2) OVER w AS after_next_id
FROM {{_views}}
WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND event_time IS NOT NULL
WINDOW w AS (PARTITION BY user_id ORDER BY event_time, event_id)
