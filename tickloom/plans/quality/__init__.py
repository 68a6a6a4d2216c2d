"""Data quality checks for duplicates, missing data, latency and inconsistencies."""
