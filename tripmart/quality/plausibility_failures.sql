WITH trips AS (
    SELECT
        dataset, source_month,
        datediff('microsecond', pickup_datetime, dropoff_datetime) / 1e6 AS duration,
        IF(isfinite(miles), miles, NULL) AS miles,
        IF(isfinite(fare), fare, NULL) AS fare
    FROM ${jobs/raw_trips}
),
checks AS (
    SELECT
        dataset, source_month,
        unnest([
            'missing_time', 'not_forward', 'over_a_day', 'bad_distance', 'too_fast', 'bad_fare'
        ]) AS check_name,
        unnest([
            duration IS NULL,
            duration <= 0,
            duration > 86400,
            miles IS NULL OR miles <= 0,
            duration > 0 AND duration < 36 * miles,
            fare IS NULL OR fare < 0
        ]) AS fails
    FROM trips
)
SELECT dataset, source_month, check_name, count(*) AS checked, count(*) FILTER (fails) AS failed
FROM checks
GROUP BY ALL
