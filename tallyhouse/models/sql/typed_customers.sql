WITH trimmed AS (
    SELECT nullif(trim(COLUMNS('^[a-z].*'), ' '), '') AS '\0', COLUMNS('^_.*') FROM raw_customers
), parsed AS (
    SELECT *,
        list_transform([created_at, updated_at], lambda v: CASE
            WHEN regexp_full_match(v, '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?')
            THEN try_cast(v || if(length(v) = 10, ' 00:00:00', '') || if(regexp_matches(v, '(Z|[+-]\d\d:\d\d)$'), '', 'Z')
                          AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END) AS times
    FROM trimmed
)
SELECT
    customer_id, lower(email) AS email, first_name, last_name,
    upper(state) AS state_code, upper(country) AS country_code, loyalty_tier,
    CASE WHEN lower(is_active) IN ('true', 't', 'yes', 'y', 'on', '1') THEN true
         WHEN lower(is_active) IN ('false', 'f', 'no', 'n', 'off', '0') THEN false END AS is_active,
    times[1] AS created_at, times[2] AS updated_at,
    try_cast(regexp_extract(_source_file_name, '\d{4}-\d\d-\d\d') AS DATE) AS delivery_date,
    _source_file_name, _source_file_row_number, _loaded_at
FROM parsed
