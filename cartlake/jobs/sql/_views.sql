SELECT * FROM {{_events}} WHERE event_type = 'page_view'
