WITH changes AS {{_product_changes}}, outcomes AS (
    SELECT product_id,
           CASE WHEN c.change_id IS NULL THEN 'untouched'
                WHEN p.base_price IS NULL THEN 'inserted'
                WHEN (p.category_id, p.product_name, p.description, p.base_price, p.stock_quantity) IS DISTINCT FROM
                     (c.category_id, c.product_name, c.description, c.base_price, c.stock_quantity) THEN 'updated'
                ELSE 'unchanged' END AS outcome,
           p.created_at
    FROM products p FULL JOIN changes c USING (product_id)
)
SELECT products.*, outcome FROM products JOIN outcomes USING (product_id) WHERE outcome IN ('untouched', 'unchanged')
UNION ALL
SELECT product_id, category_id, product_name, description, base_price, stock_quantity,
       if(outcome = 'inserted', changed_at, created_at), changed_at, outcome
FROM changes JOIN outcomes USING (product_id)
WHERE outcome IN ('inserted', 'updated')
