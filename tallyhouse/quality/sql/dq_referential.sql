WITH members AS (
    SELECT 'order_line' AS entity, order_line_id AS record_key, customer_key, customer_id, product_key, product_id
    FROM fct_order_lines
    UNION ALL
    SELECT 'inventory', inventory_snapshot_id, NULL, NULL, product_key, product_id FROM fct_inventory_snapshot
)
SELECT 'unknown_dimension_member' AS check_name, 'warn' AS severity, entity, record_key,
    'no match for ' || concat_ws(', ',
        CASE customer_key WHEN 'UNKNOWN~0' THEN 'customer ' || ifnull(customer_id, '<null>') END,
        CASE product_key WHEN 'UNKNOWN~0' THEN 'product ' || ifnull(product_id, '<null>') END) AS detail
FROM members
WHERE 'UNKNOWN~0' IN (customer_key, product_key)
UNION ALL
SELECT 'order_before_customer_created', 'warn', 'order', order_id,
    format('ordered_at {} is before customer {} created_at {}', strftime(ordered_at, '%Y-%m-%d %H:%M:%S'), customer_id,
        strftime(created_at, '%Y-%m-%d %H:%M:%S'))
FROM fct_orders JOIN dim_customer USING (customer_id)
WHERE version_number = 1 AND ordered_at < created_at
