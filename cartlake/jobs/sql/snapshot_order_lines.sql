SELECT request_id, line_no, product_id, product_name, base_price AS unit_price, quantity,
       (base_price::DECIMAL(28, 2) * quantity)::DECIMAL(38, 2) AS subtotal
FROM {{_requested_lines}} JOIN shop_users USING (user_id) LEFT JOIN products USING (product_id)
QUALIFY bool_and(base_price IS NOT NULL) OVER (PARTITION BY request_id)
