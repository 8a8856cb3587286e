"""Data quality checks for the raw tables, their loads and the downstream marts."""
