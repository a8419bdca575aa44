"""A star-schema warehouse of taxi and for-hire trips, built with PySpark."""
