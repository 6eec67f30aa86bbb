SELECT
    o.order_id, o.ordered_at::DATE AS order_date, o.ordered_at, ifnull(c.customer_key, 'UNKNOWN~0') AS customer_key,
    o.customer_id, o.order_status, o.order_status IS NOT DISTINCT FROM 'CANCELLED' AS is_cancelled, o.currency_code,
    o.source_system, o.subtotal_amount, o.discount_amount, o.tax_amount, o.shipping_amount, o.total_amount,
    ifnull(l.n, 0) AS line_count, l.units, l.gross AS lines_gross_amount, l.discount AS lines_discount_amount,
    l.net AS lines_net_amount, (o.subtotal_amount - o.discount_amount = l.net) IS TRUE AS is_reconciled,
    greatest(o._loaded_at, l.loaded_at) AS _source_loaded_at
FROM orders_current o
LEFT JOIN (
    SELECT order_id, count(*) AS n, sum(quantity)::BIGINT AS units, sum(quantity * unit_price::DECIMAL(38, 2)) AS gross,
        sum(line_discount_amount) AS discount, sum(line_total_amount) AS net, max(_loaded_at) AS loaded_at
    FROM order_lines_current
    GROUP BY ALL
) l USING (order_id)
LEFT JOIN dim_customer c
    ON c.customer_id = o.customer_id AND c.effective_from <= o.ordered_at AND o.ordered_at < c.effective_to
QUALIFY 1 = row_number() OVER (PARTITION BY o.order_id ORDER BY c.version_number DESC)
