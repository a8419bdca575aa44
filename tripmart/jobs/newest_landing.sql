SELECT dataset, ingest_date, source_month, pickup_datetime, pulocationid, dolocationid, fare
FROM ${jobs/raw_trips}
QUALIFY ingest_date = max(ingest_date) OVER (PARTITION BY dataset)
