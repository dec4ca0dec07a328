SELECT event_id, e.user_id, event_type, event_time, product_id, category_name AS category, s.device_type,
       CASE WHEN event_type = 'page_view' THEN '/products/' || category_name || '/' || product_id END AS page_url,
       CASE WHEN event_type = 'page_view' THEN payload.time_spent_seconds END AS time_spent_seconds,
       CASE WHEN event_type = 'search' THEN payload.search_term END AS search_term,
       CASE WHEN event_type = 'search' THEN payload.results_count END AS results_count,
       CASE WHEN event_type = 'click' THEN payload.element END AS element
FROM {{_events}} e LEFT JOIN {{_shelved_products}} USING (product_id) LEFT JOIN user_sessions s USING (session_id)
