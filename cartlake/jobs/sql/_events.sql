-- Each event once.
SELECT DISTINCT * FROM user_events
