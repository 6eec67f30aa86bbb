SELECT file_name, uploaded_at,
    nullif(regexp_extract(file_name, '(?s)^(customers|products|order_headers|order_lines|inventory)_.*\.csv$', 1), '')
        AS entity,
    entity || '/' || file_name || '.gz' AS landed_path,
    CASE WHEN entity IS NULL THEN 'ignored'
         WHEN row_number() OVER (PARTITION BY file_name ORDER BY uploaded_at) = 1 THEN 'landed' ELSE 'skipped' END AS outcome,
    line_count
FROM (SELECT file_name, uploaded_at, count(*) AS line_count FROM delivery_lines GROUP BY ALL)
