SELECT (SELECT coalesce(max(order_id), 0) FROM shop_orders) + row_number() OVER (ORDER BY record_no) AS order_id,
       request_id, user_id, order_date, status, shipping_option
FROM {{_order_requests}}
