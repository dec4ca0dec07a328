WITH placed AS (
    SELECT request_id, user_id, total_amount, greatest(abs(total_amount), max(abs(lines.subtotal))) < 1e8 AS fits
    FROM {{place_orders}} JOIN {{snapshot_order_lines}} lines USING (request_id)
    GROUP BY request_id, user_id, total_amount
)
SELECT request_id, user_id, total_amount, if(fits, 'booked', 'amount_too_large') AS outcome,
       CASE WHEN fits THEN (SELECT coalesce(max(order_id), 0) FROM shop_orders)
           + row_number() OVER (PARTITION BY fits ORDER BY record_no) END AS order_id
FROM placed JOIN {{_order_requests}} USING (request_id, user_id)
