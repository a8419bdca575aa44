SELECT
    dataset,
    origin.borough AS pickup_borough,
    destination.borough AS dropoff_borough,
    count(*) AS trips,
    count(*) / sum(count(*)) OVER (PARTITION BY dataset, origin.borough) AS origin_share,
    avg(miles) FILTER (isfinite(miles) AND miles > 0) AS mean_miles
FROM ${jobs/conformed_trips}
JOIN taxi_zone_dim AS origin ON origin.taxi_zone_key = pick_up_location_key
JOIN taxi_zone_dim AS destination ON destination.taxi_zone_key = drop_off_location_key
GROUP BY dataset, origin.borough, destination.borough
