WITH trips AS (
    SELECT
        date_trunc('month', PICKUP_DATETIME)::DATE AS pickup_month,
        HVFHS_LICENSE_KEY AS hvfhs_license_key,
        BASE_PASSENGER_FARE AS charged,
        DRIVER_PAY AS paid,
        isfinite(charged) AND isfinite(paid) AS has_both
    FROM ${jobs/fhvhv_fact}
    WHERE PICKUP_DATE_KEY IS NOT NULL
)
SELECT
    pickup_month,
    hvfhs_license_key,
    count(*) AS trips,
    count(*) / sum(count(*)) OVER (PARTITION BY pickup_month) AS trip_share,
    coalesce(round(sum(charged) FILTER (has_both), 2), 0) AS fare,
    coalesce(round(sum(paid) FILTER (has_both), 2), 0) AS driver_pay,
    CASE WHEN fare > 0 THEN driver_pay / fare END AS pay_ratio
FROM trips
GROUP BY pickup_month, hvfhs_license_key
