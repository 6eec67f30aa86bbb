SELECT snapshot_date, location_id, count(*) AS products, sum(on_hand_qty)::BIGINT AS on_hand,
    sum(reserved_qty)::BIGINT AS reserved, sum(available_qty)::BIGINT AS available
FROM inventory_snapshots
GROUP BY ALL
