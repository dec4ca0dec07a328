WITH numbered AS (
    SELECT *, count(*) FILTER (event_type = 'search')
                  OVER (PARTITION BY session_id ORDER BY event_time, event_id) AS search_no
    FROM {{_events}}
    WHERE session_id IS NOT NULL AND event_time IS NOT NULL
), marked AS (
    SELECT *, bool_or(event_type = 'click') OVER (PARTITION BY session_id, search_no) AS clicked FROM numbered
)
SELECT trim(lower(payload.search_term), ' ') AS search_term, count(*) AS searches,
       count(*) FILTER (payload.results_count = 0) AS zero_result_searches,
       count(*) FILTER (clicked) AS clicked_searches
FROM marked
WHERE event_type = 'search' AND search_term <> ''
GROUP BY ALL
