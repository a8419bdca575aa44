"""Readers for input tables, raw Parquet, CSV files, dimensions, the landing zone and stages."""
