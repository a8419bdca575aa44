SELECT
    hvfhs_license_num, pickup_datetime, dropoff_datetime, pulocationid, dolocationid,
    base_passenger_fare, tips, driver_pay,
    min(ingest_date) OVER trip AS first_ingest_date,
    ingest_date AS last_ingest_date
FROM fhvhv_trips
WHERE COLUMNS('^(hvfhs_license_num|(pickup|dropoff)_datetime|..locationid)$') IS NOT NULL
WINDOW trip AS (
    PARTITION BY hvfhs_license_num, pickup_datetime, dropoff_datetime, pulocationid, dolocationid
)
QUALIFY 1 = row_number() OVER (
    trip ORDER BY
        ingest_date DESC,
        base_passenger_fare DESC NULLS LAST,
        tips DESC NULLS LAST,
        driver_pay DESC NULLS LAST
)
