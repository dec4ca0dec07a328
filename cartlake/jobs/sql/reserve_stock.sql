WITH RECURSIVE wanted AS MATERIALIZED (
    SELECT request_id, product_id, sum(quantity)::BIGINT AS units, dense_rank() OVER (ORDER BY record_no) AS turn
    FROM {{snapshot_order_lines}} JOIN {{_order_requests}} USING (request_id)
    WHERE status IS DISTINCT FROM 'cancelled'
    GROUP BY request_id, record_no, product_id
), stocks AS (
    SELECT 1::BIGINT AS turn, product_id, stock_quantity::BIGINT AS stock
    FROM products SEMI JOIN wanted USING (product_id)
    UNION ALL
    SELECT s.turn + 1, s.product_id, stock - if(bool_or(units > stock) OVER (), 0, coalesce(units, 0))
    FROM stocks s LEFT JOIN wanted w ON w.turn = s.turn AND w.product_id = s.product_id
    WHERE s.turn < (SELECT max(turn) FROM wanted)
)
SELECT request_id, product_id, units, stock AS stock_before, units > stock AS is_short,
       if(bool_or(units > stock) OVER (PARTITION BY request_id), 'out_of_stock', 'reserved') AS outcome,
       stock - if(outcome = 'reserved', units, 0) AS stock_after
FROM wanted JOIN stocks USING (turn, product_id)
