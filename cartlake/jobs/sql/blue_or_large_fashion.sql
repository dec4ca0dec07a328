SELECT product_id, product_name, base_price, attributes, variant_count, matching_variants, skus
FROM {{category_products}} JOIN {{catalog_variant_search}} USING (product_id)
