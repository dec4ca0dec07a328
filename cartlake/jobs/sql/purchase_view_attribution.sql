SELECT s.order_item_id, s.user_id, s.product_id, v.event_id AS view_event_id, v.event_time AS viewed_at,
       v.device_type AS view_device, (epoch_us(s.order_date) - epoch_us(v.event_time)) // 1000000 AS seconds_to_purchase
FROM {{_sold_lines}} s
LEFT JOIN {{_views}} v ON v.user_id = s.user_id AND v.product_id = s.product_id
    AND v.event_time BETWEEN s.order_date - INTERVAL 168 HOURS AND s.order_date
WHERE s.user_id IS NOT NULL AND s.product_id IS NOT NULL AND s.order_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY s.order_item_id ORDER BY v.event_time DESC, v.event_id DESC) = 1
