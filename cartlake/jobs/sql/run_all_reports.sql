SELECT 1 AS report_no, 'fashion_products_with_attributes' AS report_name, count(*) AS row_count
FROM {{fashion_products_with_attributes}}
UNION ALL SELECT 2, 'recent_views_per_user', count(*) FROM {{recent_views_per_user}}
UNION ALL SELECT 3, 'low_stock_products', count(*) FROM {{low_stock_products}}
UNION ALL SELECT 4, 'blue_or_large_fashion', count(*) FROM {{blue_or_large_fashion}}
UNION ALL SELECT 5, 'product_popularity', count(*) FROM {{product_popularity}}
UNION ALL SELECT 6, 'searches_by_time_of_day', count(*) FROM {{searches_by_time_of_day}}
UNION ALL SELECT 7, 'cart_summary', count(*) FROM {{cart_summary}}
UNION ALL SELECT 8, 'order_history', count(*) FROM {{order_history}}
UNION ALL SELECT 9, 'return_history', count(*) FROM {{return_history}}
UNION ALL SELECT 10, 'days_between_purchases', count(*) FROM {{days_between_purchases}}
UNION ALL SELECT 11, 'cart_abandonment_rate', count(*) FROM {{cart_abandonment_rate}}
UNION ALL SELECT 12, 'bought_with_headphones', count(*) FROM {{bought_with_headphones}}
UNION ALL SELECT 13, 'customer_recency', count(*) FROM {{customer_recency}}
