-- The records that hold one JSON object. `doc -> 'x'` is a member as JSON text, so its type shows.
SELECT record_no, feed, received_at, TRY_CAST(raw_text AS JSON) AS doc
FROM inbound_records
WHERE json_type(TRY_CAST(raw_text AS JSON)) = 'OBJECT'
