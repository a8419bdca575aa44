WITH grouped AS (
    SELECT
        * EXCLUDE (source_month, ingest_date),
        count(*) AS copies,
        count(DISTINCT (source_month, ingest_date)) AS deliveries,
        min(ingest_date) AS first_ingest_date
    FROM fhvhv_trips
    GROUP BY ALL
)
SELECT
    hvfhs_license_num, pickup_datetime, dropoff_datetime, pulocationid, dolocationid,
    base_passenger_fare, copies, deliveries, first_ingest_date
FROM grouped
WHERE copies > 1
