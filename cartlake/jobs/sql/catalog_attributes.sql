SELECT product_id, coalesce(variant_no, 0) AS variant_no,
       CASE WHEN json_type(parsed, 'size') = 'VARCHAR' THEN parsed ->> 'size' END AS attr_size,
       CASE WHEN json_type(parsed, 'color') = 'VARCHAR' THEN parsed ->> 'color' END AS attr_color,
       CASE WHEN json_type(parsed, 'material') = 'VARCHAR' THEN parsed ->> 'material' END AS attr_material,
       entry.size AS variant_size, entry.color AS variant_color, entry.sku AS sku
FROM {{_catalog_objects}} LEFT JOIN {{_variants}} USING (product_id)
WHERE category = 'fashion'
