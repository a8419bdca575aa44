WITH grouped AS (
    SELECT
        HVFHS_LICENSE_KEY AS hvfhs_license_key,
        borough AS pickup_borough,
        hour(REQUEST_DATETIME)::INTEGER AS request_hour,
        count(*) AS trips,
        list_sort(list(datediff('microsecond', REQUEST_DATETIME, PICKUP_DATETIME) / 1e6)) AS waits
    FROM ${jobs/fhvhv_fact}
    JOIN taxi_zone_dim ON taxi_zone_key = PICK_UP_LOCATION_KEY
    WHERE PICKUP_DATETIME >= REQUEST_DATETIME
    GROUP BY ALL
)
SELECT
    * EXCLUDE (waits),
    waits[ceil(trips * 50 / 100)::BIGINT] AS p50_seconds,
    waits[ceil(trips * 90 / 100)::BIGINT] AS p90_seconds,
    waits[ceil(trips * 99 / 100)::BIGINT] AS p99_seconds
FROM grouped
