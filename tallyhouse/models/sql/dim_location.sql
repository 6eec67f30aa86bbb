SELECT location_id, min(snapshot_date) AS first_snapshot_date FROM inventory_snapshots GROUP BY ALL
