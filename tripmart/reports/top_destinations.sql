WITH routes AS (
    SELECT dataset, pick_up_location_key, drop_off_location_key, count(*) AS trips
    FROM ${jobs/conformed_trips}
    GROUP BY ALL
)
SELECT
    dataset,
    pick_up_location_key,
    (row_number() OVER (
        PARTITION BY dataset, pick_up_location_key ORDER BY trips DESC, drop_off_location_key
    ))::INTEGER AS place,
    drop_off_location_key,
    origin.zone_name AS pickup_zone,
    destination.zone_name AS dropoff_zone,
    trips
FROM routes
JOIN taxi_zone_dim AS origin ON origin.taxi_zone_key = pick_up_location_key
JOIN taxi_zone_dim AS destination ON destination.taxi_zone_key = drop_off_location_key
QUALIFY place <= 3
