SELECT model, column_name, value, 'warn' AS severity, count(*) AS row_count
FROM (
    SELECT 'stg_customers' AS model, 'loyalty_tier' AS column_name, loyalty_tier AS value FROM typed_customers
    WHERE loyalty_tier NOT IN ('Bronze', 'Silver', 'Gold')
    UNION ALL SELECT 'stg_order_headers', 'order_status', order_status FROM typed_order_headers
    WHERE order_status NOT IN ('PAID', 'CANCELLED')
    UNION ALL SELECT 'stg_order_headers', 'currency_code', currency_code FROM typed_order_headers
    WHERE currency_code <> 'USD'
)
GROUP BY ALL
