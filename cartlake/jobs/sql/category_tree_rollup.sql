WITH RECURSIVE placed AS (
    SELECT category_id, category_id AS root_category_id, 0 AS depth
    FROM categories
    WHERE parent_category_id IS NULL OR parent_category_id NOT IN (SELECT category_id FROM categories)
    UNION ALL
    SELECT c.category_id, root_category_id, depth + 1
    FROM placed JOIN categories c ON c.parent_category_id = placed.category_id
), subtrees AS (
    SELECT category_id AS top_id, category_id FROM categories
    UNION
    SELECT top_id, c.category_id FROM subtrees JOIN categories c ON c.parent_category_id = subtrees.category_id
), held AS (SELECT top_id, product_id, stock_quantity FROM subtrees JOIN products USING (category_id))
SELECT category_id, root_category_id, depth,
       (SELECT count(*) FROM held WHERE top_id = category_id) AS product_count,
       (SELECT coalesce(sum(stock_quantity), 0)::BIGINT FROM held WHERE top_id = category_id) AS stock_units,
       (SELECT coalesce(sum(subtotal), 0) FROM held JOIN {{_sold_lines}} USING (product_id)
        WHERE top_id = category_id) AS revenue
FROM categories LEFT JOIN placed USING (category_id)
