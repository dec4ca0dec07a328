WITH requests AS {{_return_requests}}
SELECT (SELECT coalesce(max(return_item_id), 0) FROM return_items) + row_number() OVER w AS return_item_id,
       (SELECT coalesce(max(return_id), 0) FROM return_items) + row_number() OVER w AS return_id,
       order_item_id, r.product_id, r.quantity, refund_amount, restocking_fee, 'pending' AS refund_status,
       order_id, user_id, TIMESTAMPTZ '2026-03-01 00:00:00Z' AS return_date, 'initiated' AS return_status, reason
FROM {{compute_refunds}} r
JOIN requests USING (request_id, order_item_id)
JOIN order_items USING (order_item_id)
JOIN shop_orders USING (order_id)
WHERE outcome = 'refund'
WINDOW w AS (ORDER BY request_id)
