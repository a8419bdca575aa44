SELECT *
FROM ${jobs/fhvhv_fact_with_delivery} AS fact
WHERE fact.INGEST_DATE = (
    SELECT max(raw.ingest_date) FROM fhvhv_trips AS raw WHERE raw.source_month = fact.SOURCE_MONTH
)
