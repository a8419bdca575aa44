WITH latest AS (
    SELECT * FROM green_trips
    QUALIFY ingest_date = max(ingest_date) OVER (PARTITION BY source_month)
)
SELECT
    source_month,
    lpep_pickup_datetime::DATE AS pickup_date,
    ingest_date,
    count(*) AS trips,
    coalesce(round(sum(total_amount) FILTER (isfinite(total_amount)), 2), 0) AS total
FROM latest
GROUP BY ALL
