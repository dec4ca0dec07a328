WITH items AS (SELECT DISTINCT order_id, product_id FROM order_items WHERE product_id IS NOT NULL), twos AS (
    SELECT order_id, [a.product_id, b.product_id] AS ids
    FROM items a JOIN items b USING (order_id)
    WHERE a.product_id < b.product_id
    QUALIFY count(*) OVER (PARTITION BY a.product_id, b.product_id) >= 5
), threes AS (
    SELECT order_id, list_append(twos.ids, product_id) AS ids
    FROM twos JOIN items USING (order_id)
    WHERE product_id > twos.ids[-1]
    QUALIFY count(*) OVER (PARTITION BY twos.ids, product_id) >= 5
), fours AS (
    SELECT order_id, list_append(threes.ids, product_id) AS ids
    FROM threes JOIN items USING (order_id)
    WHERE product_id > threes.ids[-1]
)
SELECT array_to_string(ids, ',') AS bundle, len(ids)::INT AS bundle_size, count(*) AS order_count
FROM (FROM twos UNION ALL FROM threes UNION ALL FROM fours)
GROUP BY ids
HAVING order_count >= 5
