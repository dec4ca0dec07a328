WITH unviewed AS (
    SELECT product_id,
           (SELECT count(*) FROM cart_items WHERE product_id = p.product_id) AS blocking_cart_lines,
           (SELECT count(*) FROM order_items WHERE product_id = p.product_id) AS blocking_order_lines,
           (SELECT count(*) FROM return_items WHERE product_id = p.product_id) AS blocking_return_lines
    FROM products p
    ANTI JOIN (FROM {{_views}} WHERE event_time >= TIMESTAMPTZ '2026-01-30 00:00:00Z') USING (product_id)
)
SELECT product_id,
       if(blocking_cart_lines + blocking_order_lines + blocking_return_lines > 0, 'blocked', 'deleted') AS outcome,
       * EXCLUDE (product_id), 0::BIGINT AS deleted_images, 0::BIGINT AS kept_images,
       outcome = 'blocked' AND product_id IN (SELECT product_id FROM product_catalog) AS has_document
FROM unviewed
