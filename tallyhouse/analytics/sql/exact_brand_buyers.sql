SELECT brand, date_trunc('week', order_date)::DATE AS week_start, count(*) AS line_count,
    count(DISTINCT customer_id) AS buyers
FROM fct_order_lines JOIN dim_product USING (product_key)
WHERE NOT is_cancelled AND customer_id IS NOT NULL AND order_date IS NOT NULL
GROUP BY brand, ROLLUP (week_start)
