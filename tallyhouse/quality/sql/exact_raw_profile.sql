WITH cells AS (
    SELECT 'customers' AS entity, column_name, value
    FROM raw_customers UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS('^[a-z].*')))
    UNION ALL
    SELECT 'products' AS entity, column_name, value
    FROM raw_products UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS('^[a-z].*')))
    UNION ALL
    SELECT 'order_headers' AS entity, column_name, value
    FROM raw_order_headers UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS('^[a-z].*')))
    UNION ALL
    SELECT 'order_lines' AS entity, column_name, value
    FROM raw_order_lines UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS('^[a-z].*')))
    UNION ALL
    SELECT 'inventory' AS entity, column_name, value
    FROM raw_inventory UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS('^[a-z].*')))
)
SELECT entity, column_name, count(*) AS row_count, count(*) FILTER (value IS NULL) AS null_count,
    count(*) FILTER (regexp_full_match(value, ' *')) AS blank_count, max(length(value))::INTEGER AS max_length,
    count(DISTINCT value) AS distinct_values
FROM cells
GROUP BY ALL
