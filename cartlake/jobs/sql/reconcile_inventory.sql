WITH readings AS (
    SELECT product_id, live_count
    FROM {{_counter_readings}}
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY record_no DESC) = 1
)
SELECT product_id,
       CASE WHEN live_count IS NULL THEN 'missing'
            WHEN stock_quantity IS NULL THEN 'stray'
            ELSE 'differs' END AS problem,
       stock_quantity, live_count, live_count::BIGINT - stock_quantity AS drift
FROM products FULL JOIN readings USING (product_id)
WHERE live_count IS DISTINCT FROM stock_quantity
