SELECT order_line_id, if(product_key = 'UNKNOWN~0', NULL, brand) AS brand, category, order_id, order_date,
    l.product_id, l.customer_id,
    if(first_name IS NULL, NULL, '***') AS first_name,
    if(last_name IS NULL, NULL, '***') AS last_name,
    if(email IS NULL, NULL, '***') AS email,
    state_code, loyalty_tier, is_cancelled, quantity, net_amount, margin_amount
FROM fct_order_lines l
JOIN dim_product USING (product_key)
JOIN dim_customer USING (customer_key)
