WITH trimmed AS (
    SELECT nullif(trim(COLUMNS('^[a-z].*'), ' '), '') AS '\0', COLUMNS('^_.*') FROM raw_order_lines
), parsed AS (
    SELECT *,
        list_transform([updated_at], lambda v: CASE
            WHEN regexp_full_match(v, '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?')
            THEN try_cast(v || if(length(v) = 10, ' 00:00:00', '') || if(regexp_matches(v, '(Z|[+-]\d\d:\d\d)$'), '', 'Z')
                          AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END) AS times,
        list_transform([unit_price, line_discount, line_total], lambda v: CASE
            WHEN regexp_full_match(v, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN try_cast(v AS DECIMAL(12, 2)) END) AS amounts,
        list_transform([quantity], lambda v: CASE
            WHEN regexp_full_match(v, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN try_cast(try_cast(v AS DECIMAL(38, 0)) AS BIGINT) END) AS quantities
    FROM trimmed
)
SELECT
    line_id AS order_line_id, order_id, product_id, quantities[1] AS quantity, amounts[1] AS unit_price,
    amounts[2] AS line_discount_amount, amounts[3] AS line_total_amount, times[1] AS updated_at,
    try_cast(regexp_extract(_source_file_name, '\d{4}-\d\d-\d\d') AS DATE) AS delivery_date,
    _source_file_name, _source_file_row_number, _loaded_at
FROM parsed
