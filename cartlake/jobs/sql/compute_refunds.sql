WITH requests AS {{_return_requests}}, decided AS (
    SELECT request_id, r.order_item_id, product_id, quantity, subtotal,
           round(subtotal::DECIMAL(20, 2) * fee_rate, 2)::DECIMAL(10, 2) AS fee,
           CASE WHEN i.order_item_id IS NULL THEN 'unknown_line'
                WHEN o.status IS DISTINCT FROM 'delivered' THEN 'not_delivered'
                WHEN r.order_item_id IN (SELECT order_item_id FROM return_items)
                  OR record_no > min(record_no) OVER (PARTITION BY r.order_item_id) THEN 'already_returned'
                ELSE 'refund' END AS outcome
    FROM requests r
    LEFT JOIN order_items i ON i.order_item_id = r.order_item_id
    LEFT JOIN shop_orders o USING (order_id)
)
SELECT request_id, order_item_id, outcome, refunds.* EXCLUDE (request_id)
FROM decided
LEFT JOIN (
    SELECT request_id, product_id, quantity, fee AS restocking_fee, (subtotal - fee)::DECIMAL(10, 2) AS refund_amount
    FROM decided
    WHERE outcome = 'refund'
) refunds USING (request_id)
