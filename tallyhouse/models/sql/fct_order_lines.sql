SELECT
    l.order_line_id, l.order_id, o.ordered_at::DATE AS order_date, o.ordered_at,
    ifnull(c.customer_key, 'UNKNOWN~0') AS customer_key, ifnull(p.product_key, 'UNKNOWN~0') AS product_key,
    o.customer_id, l.product_id, o.order_status, o.order_status IS NOT DISTINCT FROM 'CANCELLED' AS is_cancelled,
    o.currency_code, l.quantity, l.unit_price, l.quantity * l.unit_price::DECIMAL(38, 2) AS gross_amount,
    l.line_discount_amount AS discount_amount, l.line_total_amount AS net_amount,
    l.quantity * p.unit_cost::DECIMAL(38, 2) AS cost_amount, net_amount - cost_amount AS margin_amount,
    greatest(l._loaded_at, o._loaded_at) AS _source_loaded_at
FROM order_lines_current l
LEFT JOIN orders_current o USING (order_id)
LEFT JOIN dim_customer c
    ON c.customer_id = o.customer_id AND c.effective_from <= o.ordered_at AND o.ordered_at < c.effective_to
LEFT JOIN dim_product p
    ON p.product_id = l.product_id AND p.effective_from <= o.ordered_at AND o.ordered_at < p.effective_to
QUALIFY 1 = row_number() OVER (PARTITION BY l.order_line_id ORDER BY c.version_number DESC, p.version_number DESC)
