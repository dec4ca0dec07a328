WITH purged_carts AS (
    SELECT cart_id FROM carts WHERE NOT converted_to_order AND created_at < TIMESTAMPTZ '2026-01-30 00:00:00Z'
), ended AS (
    SELECT session_id,
           if(session_id IN (SELECT session_id FROM carts ANTI JOIN purged_carts USING (cart_id)), 'blocked', 'deleted')
               AS effect
    FROM user_sessions
    WHERE status IN ('expired', 'revoked') AND expires_at < TIMESTAMPTZ '2026-01-30 00:00:00Z'
), purged_sessions AS (SELECT session_id FROM ended WHERE effect = 'deleted')
SELECT 'user_sessions' AS table_name, session_id AS row_key, effect FROM ended
UNION ALL SELECT 'carts', cart_id::VARCHAR, 'deleted' FROM purged_carts
UNION ALL SELECT 'cart_items', cart_item_id::VARCHAR, 'deleted' FROM cart_items JOIN purged_carts USING (cart_id)
UNION ALL SELECT 'user_sessions', session_id, 'unlinked' FROM user_sessions
          WHERE restored_from_session_id IN (FROM purged_sessions) AND session_id NOT IN (FROM purged_sessions)
