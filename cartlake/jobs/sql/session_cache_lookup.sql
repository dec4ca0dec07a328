SELECT user_id, 'session:user:' || user_id AS cache_key, session_id IS NOT NULL AS is_cached, session_id,
       device_type, date_trunc('second', expires_at) AS expires_at, restored_from_session_id,
       (SELECT count(*) FROM {{_cached_sessions}}) AS cached_keys
FROM shop_users LEFT JOIN {{_cached_sessions}} USING (user_id)
