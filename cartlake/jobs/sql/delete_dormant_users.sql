WITH addressed_orders AS (
    SELECT user_id, list_append([p.billing_address_id FOR p IN payments], shipping_address_id) AS address_ids
    FROM shop_orders
), dormant AS (
    SELECT user_id, coalesce(len(addresses), 0) AS addresses,
           (SELECT count(*) FROM carts c LEFT JOIN user_sessions s USING (session_id)
            WHERE u.user_id IN (c.user_id, s.user_id)) AS blocking_carts,
           (SELECT count(*) FROM addressed_orders
            WHERE user_id = u.user_id OR list_has_any(address_ids, u.own_address_ids)) AS blocking_orders,
           (SELECT count(DISTINCT return_id) FROM return_items WHERE user_id = u.user_id) AS blocking_returns,
           (SELECT count(*) FROM user_sessions WHERE user_id = u.user_id) AS sessions
    FROM (SELECT *, [a.address_id FOR a IN addresses] AS own_address_ids FROM shop_users) u
    WHERE user_id NOT IN (SELECT user_id FROM user_sessions WHERE last_active_at >= TIMESTAMPTZ '2025-09-01 00:00:00Z')
)
SELECT user_id, if(blocking_carts + blocking_orders + blocking_returns > 0, 'blocked', 'deleted') AS outcome,
       blocking_carts, blocking_orders, blocking_returns,
       if(outcome = 'deleted', addresses, 0) AS deleted_addresses,
       if(outcome = 'deleted', sessions, 0) AS deleted_sessions
FROM dormant
