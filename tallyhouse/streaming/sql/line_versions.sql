SELECT DISTINCT * EXCLUDE (delivery_date, _source_file_name, _source_file_row_number, _loaded_at)
FROM typed_order_lines
WHERE order_line_id IS NOT NULL
