SELECT v.* FROM {{_views}} v JOIN shop_users USING (user_id) JOIN products USING (product_id)
