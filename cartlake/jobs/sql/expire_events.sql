SELECT coalesce(strftime(event_time AT TIME ZONE 'UTC', '%Y-%m'), 'none') AS event_month,
       count(*) FILTER (expired) AS expired_rows, count(*) FILTER (NOT expired) AS kept_rows,
       min(event_time) FILTER (NOT expired) AS oldest_kept
FROM (SELECT event_time, coalesce(event_time < TIMESTAMPTZ '2025-03-01 00:00:00Z', false) AS expired FROM user_events)
GROUP BY ALL
