SELECT
    pick_up_location_key,
    drop_off_location_key,
    count(*) FILTER (dataset = 'green') AS green_rows,
    count(*) FILTER (dataset = 'fhvhv') AS fhvhv_rows,
    avg(fare) FILTER (dataset = 'green') AS green_mean_fare,
    avg(fare) FILTER (dataset = 'fhvhv') AS fhvhv_mean_fare,
    fhvhv_mean_fare / green_mean_fare AS fare_ratio
FROM ${jobs/conformed_trips}
WHERE isfinite(fare) AND fare > 0
GROUP BY pick_up_location_key, drop_off_location_key
HAVING green_rows > 0 AND fhvhv_rows > 0
