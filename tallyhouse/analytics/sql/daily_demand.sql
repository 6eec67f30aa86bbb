SELECT product_id, order_date, sum(quantity)::BIGINT AS units
FROM fct_order_lines
WHERE NOT is_cancelled AND product_id IS NOT NULL AND order_date IS NOT NULL AND quantity IS NOT NULL
GROUP BY ALL
