SELECT request_id, payment_method, if(status = 'cancelled', 'declined', 'approved') AS payment_status,
       total_amount AS amount, order_date AS transaction_date,
       CASE WHEN contains(payment_method, 'card') THEN card_last_four END AS card_last_four,
       coalesce(billing_address_id, shipping_address_id) AS billing_address_id
FROM {{_order_requests}} JOIN {{place_orders}} USING (request_id)
WHERE outcome = 'placed'
