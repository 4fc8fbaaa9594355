"""Data quality checks for extracts before a load, and for the warehouse and report after it."""
