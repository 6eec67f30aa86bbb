SELECT *,
    count(*) OVER (PARTITION BY order_id) AS _source_row_count,
    count(DISTINCT (customer_id, order_status, currency_code, source_system, subtotal_amount, discount_amount,
                    tax_amount, shipping_amount, total_amount, ordered_at)) OVER (PARTITION BY order_id) AS _version_count
FROM typed_order_headers
WHERE order_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY order_id
    ORDER BY updated_at DESC NULLS LAST, _loaded_at DESC, _source_file_row_number DESC, _source_file_name DESC)
