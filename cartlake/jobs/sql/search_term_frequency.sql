SELECT user_id, payload.search_term, count(*) AS frequency,
       (rank() OVER (PARTITION BY user_id ORDER BY count(*) DESC))::INT AS term_rank
FROM {{_events}}
WHERE event_type = 'search' AND user_id IS NOT NULL AND payload.search_term IS NOT NULL
GROUP BY user_id, payload.search_term
