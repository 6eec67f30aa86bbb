SELECT * EXCLUDE (delivery_date, _source_row_count, _version_count) FROM orders_current
