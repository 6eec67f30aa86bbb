SELECT entity, max(_loaded_at) AS last_loaded_at, count(*) FILTER (is_last) AS last_load_rows,
    floor(epoch(TIMESTAMPTZ '2026-01-06 00:00:00Z') - epoch(last_loaded_at))::BIGINT AS age_seconds,
    max(delivery_date) AS last_delivery_date
FROM unnest(['customers', 'products', 'order_headers', 'order_lines', 'inventory']) AS feeds(entity)
LEFT JOIN (SELECT *, _loaded_at = max(_loaded_at) OVER (PARTITION BY entity) AS is_last FROM delivered_rows) USING (entity)
GROUP BY entity
