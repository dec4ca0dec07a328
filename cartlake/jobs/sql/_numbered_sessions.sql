-- The dated events of users, each with its place among the user's events and the number of its session.
SELECT *, count(*) FILTER (event_time > previous_time + INTERVAL 24 HOURS) OVER (PARTITION BY user_id ORDER BY step)
              AS session_no
FROM (
    SELECT *, lag(event_time) OVER w AS previous_time, row_number() OVER w AS step
    FROM {{_events}}
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
    WINDOW w AS (PARTITION BY user_id ORDER BY event_time, event_id)
)
