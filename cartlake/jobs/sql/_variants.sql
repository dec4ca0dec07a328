SELECT product_id, generate_subscripts(variants, 1)::INT AS variant_no, unnest(variants) AS entry FROM product_catalog
