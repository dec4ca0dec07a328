-- The accepted order requests.
WITH typed AS (
    SELECT record_no, doc,
           TRY_CAST(doc ->> 'request_id' AS BIGINT) AS request_id,
           TRY_CAST(doc ->> 'user_id' AS BIGINT) AS user_id,
           if(json_exists(doc, 'order_date'), TRY_CAST(doc ->> 'order_date' AS TIMESTAMPTZ), received_at) AS order_date,
           if(json_exists(doc, 'status'), doc ->> 'status', 'pending') AS status,
           doc ->> 'shipping_option' AS shipping_option,
           doc ->> 'payment_method' AS payment_method,
           doc ->> 'card_last_four' AS card_last_four,
           TRY_CAST(doc ->> 'billing_address_id' AS BIGINT) AS billing_address_id,
           from_json(doc -> 'lines', '[{"product_id": "BIGINT", "quantity": "INT"}]') AS lines,
           [json_type(doc, 'request_id'), json_type(doc, 'user_id')]
               || json_type(doc, '$.lines[*].product_id') || json_type(doc, '$.lines[*].quantity') AS integer_types
    FROM {{_json_records}}
    WHERE feed = 'order_requests'
)
SELECT * EXCLUDE (doc, integer_types)
FROM typed
WHERE request_id IS NOT NULL AND user_id IS NOT NULL AND list_has_all(['BIGINT', 'UBIGINT'], integer_types)
  AND ((doc ->> 'order_date') IS NULL OR order_date IS NOT NULL
       AND regexp_full_match(doc ->> 'order_date', '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?'))
  AND coalesce(status IN ('pending', 'confirmed', 'shipped', 'delivered', 'cancelled'), true)
  AND shipping_option IN ('standard', 'mid_tier', 'expedited', 'overnight')
  AND payment_method IN ('credit_card', 'debit_card', 'bank_account', 'paypal')
  AND (card_last_four IS NULL OR json_type(doc, 'card_last_four') = 'VARCHAR' AND length(card_last_four) <= 4)
  AND ((doc ->> 'billing_address_id') IS NULL
       OR json_type(doc, 'billing_address_id') LIKE '%BIGINT' AND billing_address_id IS NOT NULL)
  AND json_type(doc, 'lines') = 'ARRAY'
  AND len([line FOR line IN lines IF line.product_id IS NOT NULL AND line.quantity > 0]) = len(lines)
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY record_no) = 1
