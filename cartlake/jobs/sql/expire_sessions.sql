WITH seen AS (
    SELECT *, (SELECT max(event_time) FROM user_events e
               WHERE e.session_id = s.session_id AND e.user_id = s.user_id
                 AND event_time <= TIMESTAMPTZ '2026-03-01 00:00:00Z') AS activity
    FROM user_sessions s
), judged AS (
    SELECT *, status = 'active' AND activity IS NOT NULL AND coalesce(last_active_at < activity, true) AS refreshes,
           if(refreshes, activity + INTERVAL 24 HOUR, expires_at) AS new_expiry,
           status = 'active' AND new_expiry <= TIMESTAMPTZ '2026-03-01 00:00:00Z' AS lapses
    FROM seen
)
SELECT session_id, user_id, if(lapses, 'expired', status) AS status,
       if(refreshes, activity, last_active_at) AS last_active_at, new_expiry AS expires_at,
       CASE WHEN lapses THEN 'expired' WHEN refreshes THEN 'refreshed' ELSE 'unchanged' END AS outcome
FROM judged
