SELECT user_id, payload.search_term AS search_term,
       CASE WHEN utc_hour BETWEEN 6 AND 11 THEN 'morning'
            WHEN utc_hour BETWEEN 12 AND 17 THEN 'afternoon'
            WHEN utc_hour BETWEEN 18 AND 21 THEN 'evening'
            ELSE 'night' END AS time_of_day,
       count(*) AS frequency, max(event_time) AS last_searched
FROM (SELECT *, hour(event_time AT TIME ZONE 'UTC') AS utc_hour FROM {{_events}})
WHERE event_type = 'search' AND user_id IS NOT NULL AND payload.search_term IS NOT NULL
GROUP BY ALL
ORDER BY user_id, frequency DESC, search_term, time_of_day
