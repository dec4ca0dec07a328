SELECT *, 'stored' AS origin FROM {{_purchases}}
UNION ALL
SELECT user_id, product_id, count(*), 'added'
FROM {{_requested_lines}} JOIN shop_users USING (user_id) JOIN products USING (product_id)
ANTI JOIN {{_purchases}} USING (user_id, product_id)
GROUP BY user_id, product_id
