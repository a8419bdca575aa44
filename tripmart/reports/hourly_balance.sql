WITH events AS (
    SELECT
        unnest([pick_up_location_key, drop_off_location_key]) AS taxi_zone_key,
        unnest([pickup_datetime, dropoff_datetime]) AS moment,
        unnest([-1, 1]) AS inflow
    FROM ${jobs/conformed_trips}
)
SELECT
    taxi_zone_key,
    isodow(moment)::INTEGER AS iso_weekday,
    hour(moment)::INTEGER AS hour_of_day,
    count(*) FILTER (inflow < 0) AS pickups,
    count(*) FILTER (inflow > 0) AS dropoffs,
    sum(inflow)::BIGINT AS net_inflow
FROM events
WHERE moment IS NOT NULL
GROUP BY ALL
