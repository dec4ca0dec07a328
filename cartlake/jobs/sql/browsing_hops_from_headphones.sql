WITH RECURSIVE moves AS (
    SELECT product_id, next_id FROM {{_view_sequences}}
    WHERE next_id IS NOT NULL
    GROUP BY ALL
    HAVING count(DISTINCT user_id) >= 2
), reached(product_id, hops, nearest_source_id) USING KEY (product_id) AS (
    SELECT product_id, 0, product_id
    FROM {{_shelved_products}}
    WHERE category_name = 'electronics' AND contains(product_name, 'Headphone')
    UNION ALL
    SELECT next_id, min(hops) + 1, min(nearest_source_id)
    FROM reached JOIN moves USING (product_id)
    WHERE next_id NOT IN (SELECT product_id FROM recurring.reached)
    GROUP BY next_id
)
SELECT * FROM reached
