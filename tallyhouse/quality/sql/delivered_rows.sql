SELECT 'customers' AS entity, delivery_date, _source_file_name, _source_file_row_number, _loaded_at,
    NULL::DECIMAL(38, 2) AS amount
FROM typed_customers
UNION ALL SELECT 'products', delivery_date, _source_file_name, _source_file_row_number, _loaded_at,
    NULL FROM typed_products
UNION ALL SELECT 'order_headers', delivery_date, _source_file_name, _source_file_row_number, _loaded_at,
    total_amount FROM typed_order_headers
UNION ALL SELECT 'order_lines', delivery_date, _source_file_name, _source_file_row_number, _loaded_at,
    line_total_amount FROM typed_order_lines
UNION ALL SELECT 'inventory', delivery_date, _source_file_name, _source_file_row_number, _loaded_at,
    on_hand_qty FROM typed_inventory
