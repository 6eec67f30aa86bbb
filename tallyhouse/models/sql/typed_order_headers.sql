WITH trimmed AS (
    SELECT nullif(trim(COLUMNS('^[a-z].*'), ' '), '') AS '\0', COLUMNS('^_.*') FROM raw_order_headers
), parsed AS (
    SELECT *,
        list_transform([order_ts, updated_at], lambda v: CASE
            WHEN regexp_full_match(v, '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?')
            THEN try_cast(v || if(length(v) = 10, ' 00:00:00', '') || if(regexp_matches(v, '(Z|[+-]\d\d:\d\d)$'), '', 'Z')
                          AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END) AS times,
        list_transform([subtotal, discount, tax, shipping, total], lambda v: CASE
            WHEN regexp_full_match(v, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN try_cast(v AS DECIMAL(12, 2)) END) AS amounts
    FROM trimmed
)
SELECT
    order_id, customer_id, upper(status) AS order_status, upper(currency) AS currency_code,
    upper(source_system) AS source_system, amounts[1] AS subtotal_amount, amounts[2] AS discount_amount,
    amounts[3] AS tax_amount, amounts[4] AS shipping_amount, amounts[5] AS total_amount,
    times[1] AS ordered_at, times[2] AS updated_at,
    try_cast(regexp_extract(_source_file_name, '\d{4}-\d\d-\d\d') AS DATE) AS delivery_date,
    _source_file_name, _source_file_row_number, _loaded_at
FROM parsed
