"""Read-only data quality checks that report rows violating the declared constraints."""
