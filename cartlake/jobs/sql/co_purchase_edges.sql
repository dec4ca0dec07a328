SELECT a.product_id, b.product_id AS other_product_id, count(DISTINCT a.order_id) AS co_purchase_count
FROM order_items a JOIN order_items b ON a.order_id = b.order_id AND a.product_id <> b.product_id
GROUP BY ALL
