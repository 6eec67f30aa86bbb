WITH amounts AS (
    SELECT 'order_total_mismatch' AS check_name, 'order_header' AS entity, order_id AS record_key,
        'total {} <> subtotal - discount + tax + shipping = {}' AS wording, total_amount::VARCHAR AS stated,
        (subtotal_amount - discount_amount + tax_amount + shipping_amount)::VARCHAR AS computed
    FROM orders_current
    UNION ALL
    SELECT 'line_total_mismatch', 'order_line', order_line_id, 'line_total {} <> quantity * unit_price - line_discount = {}',
        line_total_amount::VARCHAR, (quantity * unit_price::DECIMAL(38, 2) - line_discount_amount)::VARCHAR
    FROM order_lines_current
    UNION ALL
    SELECT 'inventory_available_mismatch', 'inventory', inventory_snapshot_id, 'available {} <> on_hand - reserved = {}',
        available_qty::VARCHAR, (on_hand_qty::HUGEINT - reserved_qty)::VARCHAR
    FROM inventory_snapshots
)
SELECT check_name, 'error' AS severity, entity, record_key, format(wording, stated, computed) AS detail
FROM amounts
WHERE stated <> computed
