WITH paid AS (
    SELECT *, generate_subscripts(payments, 1)::INT AS payment_no, unnest(payments) AS payment FROM shop_orders
)
SELECT order_item_id, payment_no, user_id, username, order_id, order_date, status AS order_status, product_name,
       quantity, unit_price, subtotal, payment.payment_method, payment.payment_status, shipping_option,
       total_amount, tax_amount, shipping_fee, expected_delivery_date
FROM paid JOIN shop_users USING (user_id) JOIN order_items USING (order_id)
ORDER BY user_id, order_date DESC NULLS LAST, order_item_id, payment_no
