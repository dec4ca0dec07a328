SELECT product_id AS first_product_id, next_id AS second_product_id, after_next_id AS third_product_id,
       count(*) AS path_count, count(DISTINCT user_id) AS user_count
FROM {{_view_sequences}}
WHERE after_next_id IS NOT NULL
GROUP BY ALL
