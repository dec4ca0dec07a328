WITH requests AS {{_order_requests}}, placed AS (
    SELECT request_id, subtotal, round(subtotal * 0.08, 2)::DECIMAL(38, 2) AS tax_amount,
           fee::DECIMAL(10, 2) AS shipping_fee, subtotal + tax_amount + fee AS total_amount,
           address_id AS shipping_address_id
    FROM (SELECT request_id, sum(subtotal) AS subtotal FROM {{snapshot_order_lines}} GROUP BY request_id)
    JOIN requests USING (request_id)
    JOIN {{_shipping_fees}} USING (shipping_option)
    LEFT JOIN {{_shipping_addresses}} USING (user_id)
)
SELECT request_id, user_id,
       CASE WHEN user_id NOT IN (SELECT user_id FROM shop_users) THEN 'unknown_user'
            WHEN len(lines) = 0 THEN 'no_lines'
            WHEN subtotal IS NULL THEN 'unknown_product'
            ELSE 'placed' END AS outcome,
       placed.* EXCLUDE (request_id)
FROM requests LEFT JOIN placed USING (request_id)
