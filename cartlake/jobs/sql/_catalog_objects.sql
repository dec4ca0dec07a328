-- The catalog with its attributes as JSON, where they are an object.
SELECT *, CASE WHEN json_type(TRY_CAST(attributes AS JSON)) = 'OBJECT' THEN TRY_CAST(attributes AS JSON) END AS parsed
FROM product_catalog
