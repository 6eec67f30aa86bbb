SELECT *, md5(array_to_string(list_transform([
    strlen(order_id) || ':' || order_id, strlen(customer_id) || ':' || customer_id,
    strlen(order_status) || ':' || order_status, strlen(currency_code) || ':' || currency_code,
    strlen(source_system) || ':' || source_system, subtotal_amount::VARCHAR, discount_amount::VARCHAR,
    tax_amount::VARCHAR, shipping_amount::VARCHAR, total_amount::VARCHAR, ordered_at::VARCHAR
], lambda v: coalesce(v, '<null>')), '||')) AS _record_hash
FROM typed_order_headers
