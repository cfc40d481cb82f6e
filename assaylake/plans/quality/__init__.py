"""Data quality checks for activity records."""
