SELECT * EXCLUDE (SOURCE_MONTH, INGEST_DATE) FROM ${jobs/fhvhv_fact_with_delivery}
