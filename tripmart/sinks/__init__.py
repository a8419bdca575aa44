"""Writers for Parquet folders and tables with atomic commits."""
