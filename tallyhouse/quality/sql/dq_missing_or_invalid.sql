WITH required AS (
    SELECT 'order_header' AS entity, order_id AS id, _source_file_name, _source_file_row_number,
        ['order_id', 'customer_id', 'order_ts', 'status', 'total', 'updated_at'] AS names,
        [order_id IS NULL, customer_id IS NULL, ordered_at IS NULL, order_status IS NULL, total_amount IS NULL,
         updated_at IS NULL] AS missing
    FROM typed_order_headers
    UNION ALL
    SELECT 'order_line', order_line_id, _source_file_name, _source_file_row_number,
        ['line_id', 'order_id', 'product_id', 'quantity', 'unit_price', 'line_total', 'updated_at'],
        [order_line_id IS NULL, order_id IS NULL, product_id IS NULL, quantity IS NULL, unit_price IS NULL,
         line_total_amount IS NULL, updated_at IS NULL]
    FROM typed_order_lines
    UNION ALL
    SELECT 'inventory', NULL, _source_file_name, _source_file_row_number,
        ['snapshot_date', 'location_id', 'product_id', 'on_hand_qty', 'reserved_qty', 'available_qty'],
        [snapshot_date IS NULL, location_id IS NULL, product_id IS NULL, on_hand_qty IS NULL, reserved_qty IS NULL,
         available_qty IS NULL]
    FROM typed_inventory
)
SELECT 'missing_or_invalid_value' AS check_name, 'error' AS severity, entity,
    ifnull(id, _source_file_name || '#' || _source_file_row_number) AS record_key,
    'blank or invalid: ' || array_to_string(list_where(names, missing), ', ') AS detail
FROM required
WHERE list_bool_or(missing)
