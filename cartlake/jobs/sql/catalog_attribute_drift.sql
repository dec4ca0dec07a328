WITH taken AS (
    SELECT category, parsed, count(*) OVER (PARTITION BY category) AS category_documents
    FROM {{_catalog_objects}}
    WHERE category IS NOT NULL AND parsed IS NOT NULL
), entries AS (
    SELECT *, unnest(json_keys(parsed)) AS attribute_name, unnest(json_type(parsed, '$.*')) AS found FROM taken
)
SELECT category, attribute_name,
       CASE WHEN found = 'VARCHAR' THEN 'string' WHEN found IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(found) END AS value_type,
       count(*) AS documents, category_documents
FROM entries
GROUP BY ALL
