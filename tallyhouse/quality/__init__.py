"""Data quality: the issue log, table tests, audits and monitoring. Checks report problems but never remove data."""
