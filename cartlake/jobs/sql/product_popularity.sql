SELECT product_id, count(*) AS view_count, count(DISTINCT user_id) AS unique_viewer_count
FROM {{_views}}
WHERE product_id IS NOT NULL
GROUP BY product_id
ORDER BY view_count DESC, product_id
