WITH trimmed AS (
    SELECT nullif(trim(COLUMNS('^[a-z].*'), ' '), '') AS '\0', COLUMNS('^_.*') FROM raw_inventory
), parsed AS (
    SELECT *,
        list_transform([source_updated_at], lambda v: CASE
            WHEN regexp_full_match(v, '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?')
            THEN try_cast(v || if(length(v) = 10, ' 00:00:00', '') || if(regexp_matches(v, '(Z|[+-]\d\d:\d\d)$'), '', 'Z')
                          AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END) AS times,
        list_transform([on_hand_qty, reserved_qty, available_qty], lambda v: CASE
            WHEN regexp_full_match(v, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN try_cast(try_cast(v AS DECIMAL(38, 0)) AS BIGINT) END) AS quantities
    FROM trimmed
)
SELECT
    if(regexp_full_match(snapshot_date, '\d{4}-\d\d-\d\d'), try_cast(snapshot_date AS DATE), NULL) AS snapshot_date,
    upper(location_id) AS location_id, product_id, quantities[1] AS on_hand_qty, quantities[2] AS reserved_qty,
    quantities[3] AS available_qty, times[1] AS source_updated_at,
    try_cast(regexp_extract(_source_file_name, '\d{4}-\d\d-\d\d') AS DATE) AS delivery_date,
    _source_file_name, _source_file_row_number, _loaded_at
FROM parsed
