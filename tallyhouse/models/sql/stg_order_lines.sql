SELECT *, md5(array_to_string(list_transform([
    order_line_id, order_id, product_id, quantity::VARCHAR, unit_price::VARCHAR,
    line_discount_amount::VARCHAR, line_total_amount::VARCHAR
], lambda v: coalesce(v, '<null>')), '||')) AS _record_hash
FROM typed_order_lines
