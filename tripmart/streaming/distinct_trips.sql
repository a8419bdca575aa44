SELECT DISTINCT * EXCLUDE (source_month, ingest_date) FROM green_trips
