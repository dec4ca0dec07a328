SELECT 'session:user:' || user_id AS cache_key,
       json_object(
           'session_id', session_id, 'user_id', user_id, 'device_type', device_type,
           'last_active_at', strftime(last_active_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S'),
           'expires_at', strftime(expires_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S'),
           'restored_from_session_id', restored_from_session_id, 'status', status
       )::VARCHAR AS cache_value,
       if(seconds_left > 0, seconds_left, 86400) AS ttl_seconds
FROM (
    SELECT *, (epoch_us(expires_at) - epoch_us(TIMESTAMPTZ '2026-03-01 00:00:00Z')) // 1000000 AS seconds_left
    FROM {{_cached_sessions}}
)
