"""A commerce warehouse on PySpark: from daily CSV deliveries to a tested star schema and its reports."""
