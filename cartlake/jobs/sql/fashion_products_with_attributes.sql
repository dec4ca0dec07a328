SELECT product_id, coalesce(variant_no, 0) AS variant_no, p.* EXCLUDE (product_id), a.* EXCLUDE (product_id, variant_no)
FROM {{category_products}} p LEFT JOIN {{catalog_attributes}} a USING (product_id)
