SELECT *,
    count(*) OVER (PARTITION BY order_line_id) AS _source_row_count,
    count(DISTINCT (order_id, product_id, quantity, unit_price, line_discount_amount, line_total_amount))
        OVER (PARTITION BY order_line_id) AS _version_count
FROM typed_order_lines
WHERE order_line_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY order_line_id
    ORDER BY updated_at DESC NULLS LAST, _loaded_at DESC, _source_file_row_number DESC, _source_file_name DESC)
