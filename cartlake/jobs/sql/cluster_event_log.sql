SELECT coalesce(strftime(event_time AT TIME ZONE 'UTC', '%Y-%m'), 'none') AS event_month, count(*) AS stored_rows,
       count(DISTINCT user_id) AS user_count, count(DISTINCT product_id) AS product_count
FROM user_events
GROUP BY ALL
