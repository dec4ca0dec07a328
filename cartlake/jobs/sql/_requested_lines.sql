SELECT request_id, user_id, generate_subscripts(lines, 1)::INT AS line_no, unnest(lines, recursive := true)
FROM {{_order_requests}}
