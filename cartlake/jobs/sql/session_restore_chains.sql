WITH RECURSIVE chains AS (
    SELECT session_id, session_id AS root_session_id, 0 AS depth,
           if(restored_from_session_id IS NULL, 'complete', 'broken') AS chain_state
    FROM user_sessions
    WHERE restored_from_session_id IS NULL OR restored_from_session_id NOT IN (SELECT session_id FROM user_sessions)
    UNION ALL
    SELECT s.session_id, root_session_id, depth + 1, chain_state
    FROM chains JOIN user_sessions s ON s.restored_from_session_id = chains.session_id
)
SELECT session_id, root_session_id, depth, coalesce(chain_state, 'cycle') AS chain_state
FROM user_sessions LEFT JOIN chains USING (session_id)
