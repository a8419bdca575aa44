WITH datasets(dataset, stage_name, target_table, raw_rows) AS (
    SELECT 'green', 'green_stage', 'FACT_GREEN_TRIP', count(*) FROM green_trips
    UNION ALL
    SELECT 'fhvhv', 'fhvhv_stage', 'FACT_FHVHV_TRIP', count(*) FROM fhvhv_trips
)
SELECT
    dataset, stage_name, target_table, raw_rows,
    count(provider_key) AS fact_rows,
    count(provider_key) AS table_rows,
    min(pickup_datetime) AS first_pickup,
    max(pickup_datetime) AS last_pickup
FROM datasets
LEFT JOIN ${jobs/conformed_trips} USING (dataset)
GROUP BY ALL
