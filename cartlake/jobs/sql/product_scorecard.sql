WITH measured AS (
    SELECT product_id, category_id, stock_quantity,
           (SELECT count(*) FROM {{_views}} WHERE product_id = p.product_id) AS view_count,
           (SELECT count(DISTINCT cart_id) FROM cart_items WHERE product_id = p.product_id) AS cart_count,
           (SELECT coalesce(sum(quantity), 0)::BIGINT FROM {{_sold_lines}} WHERE product_id = p.product_id)
               AS units_sold,
           (SELECT coalesce(sum(subtotal), 0) FROM {{_sold_lines}} WHERE product_id = p.product_id) AS revenue,
           (SELECT coalesce(sum(quantity), 0)::BIGINT FROM return_items WHERE product_id = p.product_id)
               AS units_returned
    FROM products p
)
SELECT *,
       (sign(units_returned * units_sold) * 0.01
            * ((20000 * abs(units_returned) + abs(units_sold)) // nullif(2 * abs(units_sold), 0))
       )::DECIMAL(18, 2) AS return_pct,
       (rank() OVER (PARTITION BY category_id ORDER BY revenue DESC))::INT AS revenue_rank
FROM measured
