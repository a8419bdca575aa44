-- The raw trips of both datasets under common names.
SELECT
    'green' AS dataset, source_month, ingest_date, pulocationid, dolocationid,
    lpep_pickup_datetime AS pickup_datetime, lpep_dropoff_datetime AS dropoff_datetime,
    trip_distance AS miles, fare_amount AS fare, tip_amount AS tip
FROM green_trips
UNION ALL
SELECT
    'fhvhv', source_month, ingest_date, pulocationid, dolocationid,
    pickup_datetime, dropoff_datetime, trip_miles, base_passenger_fare, tips
FROM fhvhv_trips
