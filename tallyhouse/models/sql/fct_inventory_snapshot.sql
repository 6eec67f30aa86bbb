SELECT
    i.inventory_snapshot_id, i.snapshot_date, i.location_id, ifnull(p.product_key, 'UNKNOWN~0') AS product_key,
    i.product_id, i.on_hand_qty, i.reserved_qty, i.available_qty,
    i.on_hand_qty * p.unit_cost::DECIMAL(38, 2) AS on_hand_value_at_cost, i.source_updated_at,
    i._loaded_at AS _source_loaded_at
FROM (SELECT *, ifnull(source_updated_at, snapshot_date + TIME '23:59:59') AS instant FROM inventory_snapshots) i
LEFT JOIN dim_product p ON p.product_id = i.product_id AND p.effective_from <= i.instant AND i.instant < p.effective_to
QUALIFY 1 = row_number() OVER (PARTITION BY i.snapshot_date, i.location_id, i.product_id ORDER BY p.version_number DESC)
