SELECT return_item_id, user_id, username, return_id, return_date, return_status, product_id, product_name,
       quantity, refund_amount, restocking_fee, refund_status, reason
FROM return_items JOIN shop_users USING (user_id) JOIN products USING (product_id)
ORDER BY user_id, return_date DESC NULLS LAST, return_item_id
