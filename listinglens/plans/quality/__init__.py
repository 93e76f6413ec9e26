"""Data quality checks for issues that make reports silently drop or miscount records."""
