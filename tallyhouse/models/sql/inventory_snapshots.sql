SELECT snapshot_date || '~' || location_id || '~' || product_id AS inventory_snapshot_id, *,
    count(*) OVER (PARTITION BY snapshot_date, location_id, product_id) AS _source_row_count
FROM typed_inventory
WHERE inventory_snapshot_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY snapshot_date, location_id, product_id
    ORDER BY source_updated_at DESC NULLS LAST, _loaded_at DESC, _source_file_row_number DESC, _source_file_name DESC)
