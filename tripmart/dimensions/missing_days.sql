-- The new keys are a free choice and are not stated here.
WITH times AS (
    SELECT true AS is_green, unnest([lpep_pickup_datetime, lpep_dropoff_datetime]) AS moment
    FROM green_trips
    UNION ALL
    SELECT false, unnest([request_datetime, on_scene_datetime, pickup_datetime, dropoff_datetime])
    FROM fhvhv_trips
)
SELECT
    moment::DATE AS full_date,
    dayname(moment) AS day_name,
    count(*) FILTER (is_green) AS green_uses,
    count(*) FILTER (NOT is_green) AS fhvhv_uses
FROM times
ANTI JOIN date_dim ON date_dim.full_date = moment::DATE
WHERE moment IS NOT NULL
GROUP BY ALL
