WITH timed AS (
    SELECT
        source_month,
        hvfhs_license_num,
        trip_time,
        (epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / 1e6 - trip_time AS difference,
        -- Of a time that comes twice, DuckDB takes the second. The first is an hour after the
        -- time an hour before.
        least(
            epoch(timezone('America/New_York', pickup_datetime)),
            epoch(timezone('America/New_York', pickup_datetime - INTERVAL 1 HOUR)) + 3600
        ) AS departure,
        epoch(timezone('America/New_York', dropoff_datetime)) AS late_arrival,
        least(
            late_arrival,
            epoch(timezone('America/New_York', dropoff_datetime - INTERVAL 1 HOUR)) + 3600
        ) AS early_arrival
    FROM fhvhv_trips
    WHERE hvfhs_license_num IN ('HV0002', 'HV0003', 'HV0004', 'HV0005')
)
SELECT
    source_month,
    hvfhs_license_num,
    CASE
        WHEN difference IS NULL THEN 'unknown'
        WHEN abs(difference) <= 60 THEN 'agrees'
        WHEN abs(early_arrival - departure - trip_time) <= 60 THEN 'clock_change'
        WHEN abs(late_arrival - departure - trip_time) <= 60 THEN 'clock_change'
        ELSE 'disagrees'
    END AS verdict,
    count(*) AS trips,
    avg(difference) AS mean_difference
FROM timed
GROUP BY ALL
