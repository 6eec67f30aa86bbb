"""Column expression helpers built on Spark's native functions. All are independent of the session time zone."""
