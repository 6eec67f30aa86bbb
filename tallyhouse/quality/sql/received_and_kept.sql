SELECT 'order headers' AS entity, count(*) AS rows_received, (SELECT count(*) FROM fct_orders) AS rows_in_gold
FROM raw_order_headers
UNION ALL SELECT 'order lines', count(*), (SELECT count(*) FROM fct_order_lines) FROM raw_order_lines
UNION ALL SELECT 'inventory', count(*), (SELECT count(*) FROM fct_inventory_snapshot) FROM raw_inventory
UNION ALL SELECT 'customers', count(*), (SELECT count(*) - 1 FROM dim_customer) FROM raw_customers
UNION ALL SELECT 'products', count(*), (SELECT count(*) - 1 FROM dim_product) FROM raw_products
