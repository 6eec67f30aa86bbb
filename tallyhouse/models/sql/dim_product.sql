SELECT
    product_version_id AS product_key, product_id, version_number,
    sku, product_name, brand, category, list_price, unit_cost, is_active,
    valid_from, valid_to,
    CASE version_number WHEN 1 THEN TIMESTAMP '1900-01-01' ELSE valid_from END AS effective_from,
    ifnull(valid_to, TIMESTAMP '9999-12-31') AS effective_to, is_current, is_deleted_in_source
FROM products_history
UNION ALL BY NAME
SELECT
    'UNKNOWN~0' AS product_key, 'UNKNOWN' AS product_id, 0 AS version_number,
    'Unknown' AS product_name, 'Unknown' AS brand, 'Unknown' AS category,
    TIMESTAMP '1900-01-01' AS valid_from, valid_from AS effective_from, TIMESTAMP '9999-12-31' AS effective_to,
    true AS is_current, false AS is_deleted_in_source
