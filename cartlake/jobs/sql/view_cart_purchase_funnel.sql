WITH viewed AS (
    SELECT user_id, product_id, min(event_time) AS viewed_at
    FROM {{_views}}
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
    GROUP BY ALL
), carted AS (
    SELECT *, (SELECT min(event_time) FROM user_events e
               WHERE e.user_id = v.user_id AND e.product_id = v.product_id
                 AND event_type = 'add_to_cart' AND event_time >= viewed_at) AS carted_at
    FROM viewed v
), bought AS (
    SELECT *, EXISTS (FROM {{_sold_lines}} s
                      WHERE s.user_id = c.user_id AND s.product_id = c.product_id
                        AND order_date >= carted_at) AS is_bought
    FROM carted c
)
SELECT category_id, category_name, count(*) AS viewed_pairs, count(carted_at) AS carted_pairs,
       count(*) FILTER (is_bought) AS purchased_pairs
FROM bought JOIN {{_shelved_products}} USING (product_id)
GROUP BY ALL
