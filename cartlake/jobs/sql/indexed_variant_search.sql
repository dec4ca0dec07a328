SELECT product_id, count(*) FILTER (entry.color IN ('blue', 'aqua-blue')) AS color_variants,
       count(*) FILTER (entry.size = 'L') AS size_variants
FROM product_catalog JOIN {{_variants}} USING (product_id)
WHERE category = 'fashion'
GROUP BY product_id
HAVING color_variants + size_variants > 0
