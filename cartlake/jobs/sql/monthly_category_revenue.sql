SELECT strftime(order_date AT TIME ZONE 'UTC', '%Y-%m') AS order_month, coalesce(category_name, 'unknown') AS category,
       count(DISTINCT order_id) AS order_count, count(DISTINCT user_id) AS buyer_count, sum(quantity)::BIGINT AS units,
       coalesce(sum(subtotal), 0) AS gross_revenue, coalesce(sum(refund), 0) AS refunds,
       gross_revenue - refunds AS net_revenue
FROM {{_sold_lines}}
LEFT JOIN {{_shelved_products}} USING (product_id)
LEFT JOIN (SELECT order_item_id, sum(refund_amount) AS refund FROM return_items GROUP BY ALL) USING (order_item_id)
WHERE order_date IS NOT NULL
GROUP BY order_month, category
