"""Data quality checks for tables, feeds and catalogue links."""
