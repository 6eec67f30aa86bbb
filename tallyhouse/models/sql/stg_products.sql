SELECT *, md5(array_to_string(list_transform([
    product_id, sku, product_name, category, brand, list_price::VARCHAR, unit_cost::VARCHAR,
    is_active::VARCHAR
], lambda v: coalesce(v, '<null>')), '||')) AS _record_hash
FROM typed_products
