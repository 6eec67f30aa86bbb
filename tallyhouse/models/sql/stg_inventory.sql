SELECT *, md5(array_to_string(list_transform([
    snapshot_date::VARCHAR, location_id, product_id, on_hand_qty::VARCHAR, reserved_qty::VARCHAR,
    available_qty::VARCHAR
], lambda v: coalesce(v, '<null>')), '||')) AS _record_hash
FROM typed_inventory
