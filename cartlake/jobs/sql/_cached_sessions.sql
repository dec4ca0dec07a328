SELECT * FROM user_sessions
WHERE status = 'active'
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC NULLS LAST, session_id DESC) = 1
