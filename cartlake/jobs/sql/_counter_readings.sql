-- The valid readings of live stock counters.
SELECT record_no, received_at,
       TRY_CAST(doc ->> 'product_id' AS BIGINT) AS product_id, TRY_CAST(doc ->> 'counter' AS INT) AS live_count
FROM {{_json_records}}
WHERE feed = 'inventory_counters'
  AND product_id IS NOT NULL AND json_type(doc, 'product_id') LIKE '%BIGINT'
  AND live_count IS NOT NULL AND json_type(doc, 'counter') LIKE '%BIGINT'
