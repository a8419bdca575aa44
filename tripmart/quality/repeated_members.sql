WITH zones AS (
    SELECT locationid AS code, count(*) AS listings,
        min(taxi_zone_key) AS lowest_key, max(taxi_zone_key) AS highest_key
    FROM taxi_zone_dim
    GROUP BY locationid
    HAVING count(locationid) > 1
),
days AS (
    SELECT full_date AS code, count(*), min(date_key), max(date_key)
    FROM date_dim
    GROUP BY full_date
    HAVING count(full_date) > 1
)
SELECT
    'zone' AS dimension, code::VARCHAR AS member_code, * EXCLUDE (code),
    (SELECT count(*) FROM green_trips WHERE code IN (pulocationid, dolocationid)) AS green_rows,
    (SELECT count(*) FROM fhvhv_trips WHERE code IN (pulocationid, dolocationid)) AS fhvhv_rows
FROM zones
UNION ALL
SELECT
    'date', code::VARCHAR, * EXCLUDE (code),
    (
        SELECT count(*) FROM green_trips
        WHERE code IN (lpep_pickup_datetime::DATE, lpep_dropoff_datetime::DATE)
    ),
    (
        SELECT count(*) FROM fhvhv_trips
        WHERE code IN (
            request_datetime::DATE, on_scene_datetime::DATE,
            pickup_datetime::DATE, dropoff_datetime::DATE
        )
    )
FROM days
