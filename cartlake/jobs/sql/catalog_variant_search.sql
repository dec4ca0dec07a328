SELECT product_id, attributes, count(*)::INT AS variant_count,
       (count(*) FILTER (entry.color IN ('blue', 'aqua-blue') OR entry.size = 'L'))::INT AS matching_variants,
       coalesce(string_agg(entry.sku, ',' ORDER BY variant_no), '') AS skus
FROM product_catalog JOIN {{_variants}} USING (product_id)
WHERE category = 'fashion'
GROUP BY product_id, attributes
HAVING matching_variants > 0
