SELECT coalesce(p.product_id, d.product_id) AS product_id,
       CASE WHEN d.product_id IS NULL THEN 'no_document'
            WHEN p.product_id IS NULL THEN 'no_product'
            WHEN c.category_name IS DISTINCT FROM d.category THEN 'category_differs' END AS problem,
       c.category_name AS table_category, d.category AS document_category
FROM products p LEFT JOIN categories c USING (category_id) FULL JOIN product_catalog d ON d.product_id = p.product_id
WHERE problem IS NOT NULL
