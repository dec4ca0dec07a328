SELECT order_id, user_id, goods AS subtotal, round(goods * 0.08, 2)::DECIMAL(38, 2) AS tax_amount,
       fee::DECIMAL(10, 2) AS shipping_fee, goods + round(goods * 0.08, 2) + fee AS total_amount,
       address_id AS shipping_address_id
FROM (
    SELECT order_id, user_id, shipping_option, coalesce(sum(subtotal), 0) AS goods
    FROM shop_orders LEFT JOIN order_items USING (order_id)
    GROUP BY ALL
)
LEFT JOIN {{_shipping_fees}} USING (shipping_option)
LEFT JOIN {{_shipping_addresses}} USING (user_id)
