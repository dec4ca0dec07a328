SELECT * EXCLUDE (payload) FROM {{_events}}
