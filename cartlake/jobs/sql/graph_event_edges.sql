SELECT event_id,
       CASE event_type WHEN 'page_view' THEN 'VIEWED' WHEN 'search' THEN 'SEARCHED' ELSE 'ADDED_TO_CART' END
           AS edge_type,
       user_id, product_id, event_time,
       CASE WHEN event_type = 'page_view' THEN device_type END AS device,
       CASE WHEN event_type = 'search' THEN payload.search_term END AS term
FROM {{_events}} JOIN shop_users USING (user_id) JOIN products USING (product_id)
WHERE event_type IN ('page_view', 'add_to_cart', 'search')
