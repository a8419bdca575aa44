WITH days AS (SELECT full_date FROM date_dim)
SELECT
    source_month,
    outcome,
    count(*) AS trips,
    trips - count(*) FILTER (request_datetime::DATE IN (FROM days)) AS no_request_date,
    trips - count(*) FILTER (on_scene_datetime::DATE IN (FROM days)) AS no_on_scene_date,
    trips - count(*) FILTER (pickup_datetime::DATE IN (FROM days)) AS no_pickup_date,
    trips - count(*) FILTER (dropoff_datetime::DATE IN (FROM days)) AS no_dropoff_date
FROM ${quality/classified_fhvhv_trips}
GROUP BY source_month, outcome
