SELECT (row_number() OVER (ORDER BY restored_links DESC, session_count DESC, user_id))::INT AS place, *
FROM (
    SELECT user_id, count(*) AS session_count, count(DISTINCT device_type) AS device_count,
           count(restored_from_session_id) AS restored_links
    FROM user_sessions
    GROUP BY user_id
    HAVING device_count >= 2
)
QUALIFY place <= 5
