"""Data quality checks that validate entire tables against the schema constraints."""
