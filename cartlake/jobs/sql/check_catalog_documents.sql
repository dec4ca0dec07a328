SELECT record_no, '' AS field_name, 'malformed' AS problem
FROM inbound_records ANTI JOIN {{_json_records}} USING (record_no)
WHERE feed = 'product_catalog.json'
UNION ALL
SELECT record_no, field_name, if(json_exists(doc, field_name), 'wrong_type', 'missing')
FROM (
    SELECT *, unnest(['product_id', 'category', 'attributes', 'variants', 'tags']) AS field_name,
           unnest(['%BIGINT', 'VARCHAR', 'OBJECT', 'ARRAY', 'ARRAY']) AS expected_type
    FROM {{_json_records}}
    WHERE feed = 'product_catalog.json'
)
WHERE coalesce(json_type(doc, field_name) NOT LIKE expected_type, expected_type <> 'ARRAY')
   OR field_name = 'product_id' AND TRY_CAST(doc ->> 'product_id' AS BIGINT) IS NULL
