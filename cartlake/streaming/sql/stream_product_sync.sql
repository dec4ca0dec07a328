SELECT coalesce(d.product_id, c.product_id) AS product_id,
       if(change_id IS NULL, d.category, category_name) AS category,
       if(d.product_id IS NULL, '{}', d.attributes) AS attributes,
       change_id AS last_change_id, 'product:' || c.product_id AS invalidated_key,
       CASE WHEN change_id IS NULL THEN 'untouched'
            WHEN d.product_id IS NULL THEN 'created'
            ELSE 'synced' END AS outcome
FROM {{_product_changes}} c
LEFT JOIN categories USING (category_id)
FULL JOIN product_catalog d ON d.product_id = c.product_id
