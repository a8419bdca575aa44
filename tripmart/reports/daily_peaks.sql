-- One sweep per operator, with a step of zero at midnight to look at the start of each day.
WITH steps AS (
    SELECT
        hvfhs_license_num,
        unnest([pickup_datetime, dropoff_datetime, dropoff_datetime::DATE::TIMESTAMP]) AS peak_at,
        unnest([1, -1, 0]) AS step
    FROM fhvhv_trips
    WHERE hvfhs_license_num IN ('HV0002', 'HV0003', 'HV0004', 'HV0005')
        AND dropoff_datetime > pickup_datetime
        AND dropoff_datetime <= pickup_datetime + INTERVAL 24 HOUR
),
levels AS (
    SELECT
        hvfhs_license_num,
        peak_at::DATE AS service_date,
        (sum(step) OVER (PARTITION BY hvfhs_license_num ORDER BY peak_at))::BIGINT AS peak_trips,
        peak_at
    FROM steps
)
SELECT *
FROM levels
WHERE peak_trips > 0
QUALIFY 1 = row_number() OVER (
    PARTITION BY hvfhs_license_num, service_date ORDER BY peak_trips DESC, peak_at
)
