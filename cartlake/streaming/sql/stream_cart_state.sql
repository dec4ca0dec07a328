SELECT user_id, product_id, list_reduce([0] || steps, lambda held, step: greatest(held + step, 0))::BIGINT AS quantity,
       updated_at
FROM (
    SELECT user_id, product_id, list(if(event_type = 'add_to_cart', 1, -1) ORDER BY event_time, event_id) AS steps,
           max(event_time) AS updated_at
    FROM {{_events}}
    WHERE event_type IN ('add_to_cart', 'remove_from_cart')
      AND user_id IS NOT NULL AND product_id IS NOT NULL AND event_time IS NOT NULL
    GROUP BY user_id, product_id
)
WHERE quantity > 0
