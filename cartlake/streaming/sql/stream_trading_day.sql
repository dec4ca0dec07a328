WITH requests AS MATERIALIZED {{_order_requests}}, versions AS MATERIALIZED (
    SELECT product_id, category_id, product_name, base_price, stock_quantity, NULL AS change_id, NULL AS changed_no
    FROM products
    UNION ALL
    SELECT product_id, category_id, product_name, base_price, stock_quantity, change_id, record_no
    FROM {{_accepted_changes}}
), lines AS (
    SELECT request_id, record_no, shipping_option, product_id, quantity, quantity * (
               SELECT base_price::DECIMAL(28, 2) FROM versions v
               WHERE v.product_id = l.product_id AND coalesce(changed_no < r.record_no, true)
               ORDER BY change_id DESC NULLS LAST LIMIT 1
           ) AS subtotal
    FROM {{_requested_lines}} l JOIN requests r USING (request_id, user_id) SEMI JOIN shop_users USING (user_id)
    WHERE status IS DISTINCT FROM 'cancelled'
), sales AS (
    SELECT lines.* FROM lines JOIN {{_shipping_fees}} USING (shipping_option)
    WINDOW request AS (PARTITION BY request_id)
    QUALIFY bool_and(coalesce(abs(subtotal) < 1e8, false)) OVER request
        AND abs(sum(subtotal) OVER request + round(sum(subtotal) OVER request * 0.08, 2) + fee) < 1e8
), closing AS (
    FROM versions QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY change_id DESC NULLS LAST) = 1
), totals AS (
    SELECT closing.*, coalesce(sum(quantity), 0) AS units_sold, coalesce(sum(subtotal), 0) AS revenue,
           coalesce(sum(quantity) FILTER (coalesce(record_no > changed_no, true)), 0) AS units_since
    FROM closing LEFT JOIN sales USING (product_id)
    GROUP BY ALL
)
SELECT product_id, product_name, base_price, (stock_quantity - units_since)::BIGINT AS stock_quantity,
       units_sold::BIGINT AS units_sold, revenue::DECIMAL(38, 2) AS revenue,
       coalesce(refunded, 0)::DECIMAL(38, 2) AS refunded,
       coalesce(totals.stock_quantity - units_since < 5 AND category_id IN (SELECT category_id FROM categories), false)
           AS is_low_stock
FROM totals
LEFT JOIN (SELECT product_id, sum(refund_amount) AS refunded FROM {{compute_refunds}} GROUP BY ALL) USING (product_id)
