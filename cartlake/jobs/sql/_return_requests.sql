-- The accepted return requests.
SELECT record_no, TRY_CAST(doc ->> 'request_id' AS BIGINT) AS request_id,
       TRY_CAST(doc ->> 'order_item_id' AS BIGINT) AS order_item_id,
       TRY_CAST(doc ->> 'fee_rate' AS DECIMAL(18, 12)) AS fee_rate,
       doc ->> 'reason' AS reason
FROM {{_json_records}}
WHERE feed = 'return_requests'
  AND request_id IS NOT NULL AND json_type(doc, 'request_id') LIKE '%BIGINT'
  AND order_item_id IS NOT NULL AND json_type(doc, 'order_item_id') LIKE '%BIGINT'
  AND fee_rate IN (0, 0.1, 0.15) AND json_type(doc, 'fee_rate') <> 'VARCHAR'
  AND (reason IS NULL OR json_type(doc, 'reason') = 'VARCHAR')
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY record_no) = 1
