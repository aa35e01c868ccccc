"""Data quality checks for key, column width and referential integrity violations in the extracts."""
