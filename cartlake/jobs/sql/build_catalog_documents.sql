SELECT product_id, coalesce(variant_no, 0) AS variant_no, category_name AS category,
       entry.size AS variant_size, entry.color AS variant_color,
       CASE category_name
           WHEN 'fashion' THEN 'FA-' || product_id || '-' || entry.size || '-' || left(entry.color, 3)
           WHEN 'electronics' THEN 'EL-' || product_id || '-' || (variant_no - 1)
           WHEN 'home_decor' THEN 'HD-' || product_id || '-' || (variant_no - 1)
           ELSE 'GN-' || product_id || '-' || (variant_no - 1)
       END AS sku,
       coalesce(len(tags), 0)::INT AS tag_count
FROM {{_shelved_products}} LEFT JOIN product_catalog USING (product_id) LEFT JOIN {{_variants}} USING (product_id)
