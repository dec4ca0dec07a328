WITH RECURSIVE effects AS (
    SELECT product_id, record_no, received_at, request_id, sum(quantity)::BIGINT AS units, NULL::INT AS live_count
    FROM {{_requested_lines}}
    JOIN (SELECT request_id, record_no FROM {{_order_requests}} WHERE status IS DISTINCT FROM 'cancelled')
        USING (request_id)
    JOIN inbound_records USING (record_no)
    WHERE request_id IN (SELECT request_id FROM {{book_placed_orders}} WHERE outcome = 'booked')
    GROUP BY product_id, record_no, received_at, request_id
    UNION ALL
    SELECT product_id, record_no, received_at, NULL, 0, live_count FROM {{_counter_readings}}
), steps AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY record_no) AS step FROM effects
), states AS (
    SELECT 0::BIGINT AS step, NULL::BIGINT AS request_id, product_id, 0::BIGINT AS units,
           stock_quantity::BIGINT AS stock_after, '' AS action, NULL::BIGINT AS counter_after,
           NULL::TIMESTAMPTZ AS expires_at
    FROM products
    UNION ALL
    SELECT s.step, s.request_id, s.product_id, s.units, stock_after - s.units,
           if(expires_at > received_at, 'decremented', 'reloaded'),
           coalesce(live_count, if(expires_at > received_at, counter_after, stock_after) - s.units),
           if(live_count IS NULL AND expires_at > received_at, expires_at, received_at + INTERVAL 300 SECOND)
    FROM states JOIN steps s ON s.product_id = states.product_id AND s.step = states.step + 1
)
SELECT * EXCLUDE (step) FROM states WHERE request_id IS NOT NULL
