WITH checked(entity, _source_file_name, _source_file_row_number, _loaded_at, cell) AS (
    SELECT 'customers', _source_file_name, _source_file_row_number, _loaded_at, unnest([
        ('created_at', r.created_at, t.created_at IS NULL, 'time'),
        ('updated_at', r.updated_at, t.updated_at IS NULL, 'time'),
        ('is_active', r.is_active, t.is_active IS NULL, 'flag')])
    FROM raw_customers r JOIN typed_customers t USING (_source_file_name, _source_file_row_number, _loaded_at)
    UNION ALL
    SELECT 'products', _source_file_name, _source_file_row_number, _loaded_at, unnest([
        ('list_price', r.list_price, t.list_price IS NULL, 'amount'),
        ('unit_cost', r.unit_cost, t.unit_cost IS NULL, 'amount'),
        ('is_active', r.is_active, t.is_active IS NULL, 'flag'),
        ('updated_at', r.updated_at, t.updated_at IS NULL, 'time')])
    FROM raw_products r JOIN typed_products t USING (_source_file_name, _source_file_row_number, _loaded_at)
    UNION ALL
    SELECT 'order_headers', _source_file_name, _source_file_row_number, _loaded_at, unnest([
        ('order_ts', r.order_ts, t.ordered_at IS NULL, 'time'),
        ('subtotal', r.subtotal, t.subtotal_amount IS NULL, 'amount'),
        ('discount', r.discount, t.discount_amount IS NULL, 'amount'),
        ('tax', r.tax, t.tax_amount IS NULL, 'amount'),
        ('shipping', r.shipping, t.shipping_amount IS NULL, 'amount'),
        ('total', r.total, t.total_amount IS NULL, 'amount'),
        ('updated_at', r.updated_at, t.updated_at IS NULL, 'time')])
    FROM raw_order_headers r JOIN typed_order_headers t USING (_source_file_name, _source_file_row_number, _loaded_at)
    UNION ALL
    SELECT 'order_lines', _source_file_name, _source_file_row_number, _loaded_at, unnest([
        ('quantity', r.quantity, t.quantity IS NULL, 'quantity'),
        ('unit_price', r.unit_price, t.unit_price IS NULL, 'amount'),
        ('line_discount', r.line_discount, t.line_discount_amount IS NULL, 'amount'),
        ('line_total', r.line_total, t.line_total_amount IS NULL, 'amount'),
        ('updated_at', r.updated_at, t.updated_at IS NULL, 'time')])
    FROM raw_order_lines r JOIN typed_order_lines t USING (_source_file_name, _source_file_row_number, _loaded_at)
    UNION ALL
    SELECT 'inventory', _source_file_name, _source_file_row_number, _loaded_at, unnest([
        ('snapshot_date', r.snapshot_date, t.snapshot_date IS NULL, 'date'),
        ('on_hand_qty', r.on_hand_qty, t.on_hand_qty IS NULL, 'quantity'),
        ('reserved_qty', r.reserved_qty, t.reserved_qty IS NULL, 'quantity'),
        ('available_qty', r.available_qty, t.available_qty IS NULL, 'quantity'),
        ('source_updated_at', r.source_updated_at, t.source_updated_at IS NULL, 'time')])
    FROM raw_inventory r JOIN typed_inventory t USING (_source_file_name, _source_file_row_number, _loaded_at)
)
SELECT * EXCLUDE (cell), cell[1] AS column_name, cell[2] AS raw_value, 'invalid_' || cell[4] AS reason
FROM checked
WHERE cell[3] AND trim(cell[2], ' ') <> ''
