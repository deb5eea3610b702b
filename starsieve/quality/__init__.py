"""Read-only data quality checks on the raw feeds, the error table and the stored tables."""
