SELECT 'header_lines_mismatch' AS check_name, 'warn' AS severity, 'order' AS entity, order_id AS record_key,
    format('subtotal - discount = {} but lines net = {}', (subtotal_amount - discount_amount)::VARCHAR,
        ifnull(lines_net_amount::VARCHAR, 'no lines')) AS detail
FROM fct_orders
WHERE NOT is_reconciled
UNION ALL
SELECT 'header_subtotal_inconsistent', 'warn', 'order', order_id,
    format('subtotal {} matches neither lines gross {} nor lines net {}; header discount {} vs line discounts {}',
        subtotal_amount::VARCHAR, lines_gross_amount::VARCHAR, lines_net_amount::VARCHAR, discount_amount::VARCHAR,
        lines_discount_amount::VARCHAR)
FROM fct_orders
WHERE line_count > 0 AND subtotal_amount NOT IN (lines_gross_amount, lines_net_amount)
