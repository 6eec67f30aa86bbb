SELECT * EXCLUDE (gross_margin, avg_order_value) FROM sales_daily_summary
