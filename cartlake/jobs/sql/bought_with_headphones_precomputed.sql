SELECT (row_number() OVER (ORDER BY co_purchase_count DESC, other.product_id, e.product_id))::INT AS place,
       e.product_id AS source_product_id, other.product_id, other.product_name, co_purchase_count
FROM {{co_purchase_edges}} e
JOIN products source ON source.product_id = e.product_id
JOIN products other ON other.product_id = e.other_product_id
WHERE contains(source.product_name, 'Headphone')
QUALIFY place <= 3
