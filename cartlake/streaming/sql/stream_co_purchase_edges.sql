WITH lines AS {{_requested_lines}}, added AS (
    SELECT a.product_id, b.product_id AS other_product_id, count(DISTINCT a.request_id) AS orders
    FROM lines a JOIN lines b ON a.request_id = b.request_id AND a.product_id <> b.product_id
    GROUP BY ALL
)
SELECT product_id, other_product_id, coalesce(co_purchase_count, 0) + coalesce(orders, 0) AS co_purchase_count,
       coalesce(orders, 0) AS added_count
FROM {{co_purchase_edges}} FULL JOIN added USING (product_id, other_product_id)
