SELECT (row_number() OVER (ORDER BY total_amount DESC, cart_id))::INT AS place, * EXCLUDE (created_at)
FROM {{cart_summary}}
QUALIFY place <= 10
