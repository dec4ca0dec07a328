WITH found AS (
    SELECT 'category' AS field_path, category AS field_value, product_id FROM {{stream_product_sync}}
    UNION ALL
    SELECT 'attributes.' || name, parsed ->> name, product_id
    FROM (SELECT *, unnest(['color', 'size']) AS name FROM {{_catalog_objects}})
    WHERE json_type(parsed, name) = 'VARCHAR'
    UNION ALL
    SELECT unnest(['variants.color', 'variants.size']), unnest([entry.color, entry.size]), product_id FROM {{_variants}}
)
SELECT *, count(*)::INT AS occurrences FROM found WHERE field_value IS NOT NULL GROUP BY ALL
