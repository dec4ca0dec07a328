WITH targets AS (
    SELECT category_id, product_id,
           NOT bool_or(contains(product_name, 'Headphone')) OVER (PARTITION BY category_id) AS used_fallback
    FROM {{_shelved_products}}
    QUALIFY used_fallback OR contains(product_name, 'Headphone')
), paths AS (
    SELECT category_id, used_fallback, other.product_id, count(*) AS co_purchase_count
    FROM targets
    JOIN {{_purchases}} target USING (product_id)
    JOIN {{_purchases}} other ON other.user_id = target.user_id AND other.product_id <> target.product_id
    GROUP BY ALL
)
SELECT paths.category_id,
       (row_number() OVER (PARTITION BY paths.category_id ORDER BY co_purchase_count DESC, product_id))::INT AS place,
       used_fallback, product_id, product_name, co_purchase_count
FROM paths JOIN products USING (product_id)
QUALIFY place <= 3
