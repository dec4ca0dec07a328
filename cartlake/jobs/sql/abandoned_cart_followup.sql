WITH lines AS (
    SELECT cart_id, c.user_id, i.quantity * p.base_price::DECIMAL(28, 2) AS worth,
           EXISTS (FROM {{_sold_lines}} s
                   WHERE s.user_id = c.user_id AND s.product_id = i.product_id
                     AND s.order_date BETWEEN c.created_at AND c.created_at + INTERVAL 168 HOURS) AS recovered
    FROM carts c JOIN cart_items i USING (cart_id) JOIN products p ON p.product_id = i.product_id
    WHERE c.user_id IS NOT NULL AND NOT converted_to_order AND c.created_at >= TIMESTAMPTZ '2026-01-30 00:00:00Z'
)
SELECT cart_id, user_id, count(*) AS line_count, sum(worth) AS cart_value,
       count(*) FILTER (recovered) AS recovered_lines, coalesce(sum(worth) FILTER (NOT recovered), 0) AS lost_value
FROM lines
GROUP BY ALL
