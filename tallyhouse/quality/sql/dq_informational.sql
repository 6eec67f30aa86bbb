SELECT 'cancelled_order_with_amount' AS check_name, 'info' AS severity, 'order' AS entity, order_id AS record_key,
    format('status CANCELLED but total {} retained; excluded from net sales', total_amount::VARCHAR) AS detail
FROM orders_current
WHERE order_status = 'CANCELLED' AND total_amount <> 0
UNION ALL
SELECT 'deleted_in_source', 'info', entity, id, format('missing from the latest {} snapshot', entity)
FROM (
    SELECT 'customer' AS entity, customer_id AS id, is_current, is_deleted_in_source FROM customers_history
    UNION ALL SELECT 'product', product_id, is_current, is_deleted_in_source FROM products_history
)
WHERE is_current AND is_deleted_in_source
