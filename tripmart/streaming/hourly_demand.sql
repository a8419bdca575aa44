SELECT
    pulocationid,
    date_trunc('hour', pickup_datetime) AS hour_start,
    count(*) AS trips,
    coalesce(round(sum(base_passenger_fare) FILTER (isfinite(base_passenger_fare)), 2), 0) AS fare
FROM fhvhv_trips
WHERE pulocationid IS NOT NULL AND pickup_datetime IS NOT NULL
GROUP BY ALL
