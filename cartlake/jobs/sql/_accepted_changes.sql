-- The accepted product changes.
WITH typed AS (
    SELECT record_no, doc,
           TRY_CAST(doc ->> 'change_id' AS BIGINT) AS change_id,
           TRY_CAST(doc ->> 'changed_at' AS TIMESTAMPTZ) AS changed_at,
           TRY_CAST(doc ->> 'product_id' AS BIGINT) AS product_id,
           TRY_CAST(doc ->> 'category_id' AS BIGINT) AS category_id,
           doc ->> 'product_name' AS product_name,
           doc ->> 'description' AS description,
           TRY_CAST(doc ->> 'base_price' AS DECIMAL(10, 2)) AS base_price,
           TRY_CAST(doc ->> 'stock_quantity' AS INT) AS stock_quantity
    FROM {{_json_records}}
    WHERE feed = 'product_changes'
), accepted AS (
    SELECT * EXCLUDE (doc)
    FROM typed
    WHERE change_id IS NOT NULL AND json_type(doc, 'change_id') LIKE '%BIGINT'
      AND product_id IS NOT NULL AND json_type(doc, 'product_id') LIKE '%BIGINT'
      AND stock_quantity IS NOT NULL AND json_type(doc, 'stock_quantity') LIKE '%BIGINT'
      AND ((doc ->> 'category_id') IS NULL OR category_id IS NOT NULL AND json_type(doc, 'category_id') LIKE '%BIGINT')
      AND changed_at IS NOT NULL
      AND regexp_full_match(doc ->> 'changed_at', '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?')
      AND json_type(doc, 'product_name') = 'VARCHAR' AND length(product_name) <= 255
      AND (description IS NULL OR json_type(doc, 'description') = 'VARCHAR')
      AND base_price IS NOT NULL AND regexp_full_match((doc -> 'base_price')::VARCHAR, '-?\d+(\.\d\d?)?')
    QUALIFY row_number() OVER (PARTITION BY change_id ORDER BY record_no) = 1
)
SELECT * FROM accepted
