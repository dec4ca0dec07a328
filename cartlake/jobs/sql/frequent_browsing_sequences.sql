WITH RECURSIVE views AS MATERIALIZED (
    SELECT user_id, product_id, row_number() OVER (PARTITION BY user_id ORDER BY event_time, event_id) AS step
    FROM {{_views}}
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND event_time IS NOT NULL
), followed AS (
    SELECT user_id, [product_id] AS ids, min(step) AS completed_at FROM views GROUP BY user_id, product_id
    UNION ALL
    SELECT f.user_id, list_append(ids, product_id), min(step)
    FROM followed f JOIN views v ON v.user_id = f.user_id AND step > completed_at
    WHERE len(ids) < 4
    GROUP BY f.user_id, ids, product_id
    QUALIFY count(*) OVER (PARTITION BY ids, product_id) >= 10
)
SELECT array_to_string(ids, ',') AS view_sequence, len(ids)::INT AS sequence_length, count(*) AS user_count
FROM followed
WHERE len(ids) > 1
GROUP BY ids
