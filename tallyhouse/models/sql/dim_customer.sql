SELECT
    customer_version_id AS customer_key, customer_id, version_number,
    first_name, last_name, email, state_code, country_code, loyalty_tier, is_active, created_at,
    valid_from, valid_to,
    CASE version_number WHEN 1 THEN TIMESTAMP '1900-01-01' ELSE valid_from END AS effective_from,
    ifnull(valid_to, TIMESTAMP '9999-12-31') AS effective_to, is_current, is_deleted_in_source
FROM customers_history
UNION ALL BY NAME
SELECT
    'UNKNOWN~0' AS customer_key, 'UNKNOWN' AS customer_id, 0 AS version_number,
    'Unknown' AS first_name, 'Unknown' AS last_name,
    TIMESTAMP '1900-01-01' AS valid_from, valid_from AS effective_from, TIMESTAMP '9999-12-31' AS effective_to,
    true AS is_current, false AS is_deleted_in_source
