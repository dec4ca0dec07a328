SELECT user_id, min(event_time) AS session_start, max(event_time) AS last_active_at,
       max(event_time) + INTERVAL 24 HOURS AS expires_at, count(*) AS event_count,
       count(DISTINCT device_type) AS device_count,
       arg_max(device_type, step) FILTER (device_type IS NOT NULL) AS last_device
FROM {{_numbered_sessions}}
GROUP BY user_id, session_no
