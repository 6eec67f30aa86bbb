WITH versions AS (
    SELECT 'customers_history' AS model, customer_id AS id, customer_version_id AS version_id, valid_from, valid_to
    FROM customers_history
    UNION ALL SELECT 'products_history', product_id, product_version_id, valid_from, valid_to FROM products_history
)
SELECT model, 'has_one_current_version' AS test_name, id AS record_key, 'error' AS severity,
    count(*) - count(v.valid_to) AS current_count, NULL::TIMESTAMP AS valid_from, NULL::TIMESTAMP AS valid_to
FROM versions v GROUP BY model, id HAVING current_count <> 1
UNION ALL
SELECT model, 'valid_period', version_id, 'error', NULL, valid_from, valid_to FROM versions WHERE valid_from >= valid_to
