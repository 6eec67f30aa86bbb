WITH incremental AS (
    SELECT 'order_header' AS entity, order_id AS id, _record_hash, updated_at, _source_file_name FROM stg_order_headers
    UNION ALL
    SELECT 'order_line', order_line_id,
        to_json((order_id, product_id, quantity, unit_price, line_discount_amount, line_total_amount))::VARCHAR,
        updated_at, _source_file_name
    FROM typed_order_lines
), snapshots AS (
    SELECT 'customer' AS entity, [customer_id] AS id, _source_file_name FROM typed_customers
    UNION ALL SELECT 'product', [product_id], _source_file_name FROM typed_products
    UNION ALL SELECT 'inventory', [snapshot_date::VARCHAR, location_id, product_id], _source_file_name FROM typed_inventory
)
SELECT 'duplicate_record_received' AS check_name, 'warn' AS severity, entity, id AS record_key,
    count(*) || ' identical rows in ' || string_agg(DISTINCT _source_file_name, ', ' ORDER BY _source_file_name) AS detail
FROM incremental GROUP BY entity, id, _record_hash, updated_at HAVING count(*) > 1
UNION ALL
SELECT 'duplicate_record_received', 'warn', entity, if(list_count(id) = len(id), array_to_string(id, '~'), NULL),
    count(*) || ' rows in ' || _source_file_name
FROM snapshots GROUP BY entity, id, _source_file_name HAVING count(*) > 1
