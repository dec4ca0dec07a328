SELECT (event_time AT TIME ZONE 'UTC')::DATE AS view_date, product_id, count(*) AS view_count
FROM {{_views}}
WHERE product_id IS NOT NULL AND event_time IS NOT NULL
GROUP BY ALL
