WITH targets AS (
    SELECT product_id
    FROM {{_shelved_products}}
    WHERE category_name = 'electronics'
    QUALIFY contains(product_name, 'Headphone') OR NOT bool_or(contains(product_name, 'Headphone')) OVER ()
), paths AS (
    SELECT other.product_id, count(*) AS co_purchase_count
    FROM targets
    JOIN {{_purchases}} target USING (product_id)
    JOIN {{_purchases}} other ON other.user_id = target.user_id AND other.product_id <> target.product_id
    GROUP BY ALL
)
SELECT (row_number() OVER (ORDER BY co_purchase_count DESC, product_id))::INT AS place,
       product_id, product_name, co_purchase_count
FROM paths JOIN products USING (product_id)
QUALIFY place <= 3
ORDER BY place
