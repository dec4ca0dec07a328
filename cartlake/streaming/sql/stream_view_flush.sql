SELECT time_bucket(INTERVAL 5 MINUTES, event_time) AS window_start, product_id,
       window_start + INTERVAL 5 MINUTES AS window_end, count(*) AS view_count
FROM {{_views}}
WHERE product_id IS NOT NULL AND event_time IS NOT NULL
GROUP BY window_start, product_id
