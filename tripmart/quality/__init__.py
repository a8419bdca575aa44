"""Data quality checks for dropped rows, duplicated rows and silently loaded bad data."""
