SELECT *, opening_stock - units_ordered + units_returned AS live_stock
FROM (
    SELECT product_id, stock_quantity AS opening_stock,
           (SELECT coalesce(sum(quantity), 0)::BIGINT FROM {{_sold_lines}} WHERE product_id = p.product_id)
               AS units_ordered,
           (SELECT coalesce(sum(quantity), 0)::BIGINT FROM return_items WHERE product_id = p.product_id)
               AS units_returned
    FROM products p
)
