"""Data quality checks that detect corrupt or missing data before it affects the report."""
