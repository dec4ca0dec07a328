SELECT category, count(DISTINCT product_id) AS documents,
       count(DISTINCT product_id) FILTER (entry.color IN ('blue', 'aqua-blue')) AS blue_documents,
       count(DISTINCT product_id) FILTER (entry.size = 'L') AS large_documents,
       count(DISTINCT product_id) FILTER (entry.color IN ('blue', 'aqua-blue') OR entry.size = 'L')
           AS matching_documents
FROM product_catalog LEFT JOIN {{_variants}} USING (product_id)
WHERE category IS NOT NULL
GROUP BY category
