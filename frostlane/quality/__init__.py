"""Data quality checks that validate the data and identify rows that need repair."""
