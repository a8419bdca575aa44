"""Load and validate staged JSON records."""
