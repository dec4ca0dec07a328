WITH compared AS (
    SELECT o.*, due.subtotal AS goods, due.tax_amount AS due_tax, due.shipping_fee AS due_fee
    FROM shop_orders o JOIN {{reprice_orders}} due USING (order_id)
), checks AS (
    SELECT order_id, 'tax' AS check_name, due_tax AS expected, tax_amount::DECIMAL(38, 2) AS actual FROM compared
    UNION ALL SELECT order_id, 'shipping', due_fee, shipping_fee FROM compared
    UNION ALL SELECT order_id, 'total', goods + tax_amount + shipping_fee, total_amount FROM compared
    UNION ALL SELECT order_id, 'payment', if(status = 'cancelled', 0, total_amount),
                     coalesce(list_sum([p.amount FOR p IN payments IF p.payment_status = 'approved']), 0)
              FROM compared
)
SELECT * FROM checks WHERE expected IS NOT NULL AND expected IS DISTINCT FROM actual
