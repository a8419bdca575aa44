SELECT
    'green' AS dataset,
    VENDOR_KEY AS provider_key,
    LPEP_PICKUP_DATE_KEY AS pickup_date_key,
    PICK_UP_LOCATION_KEY AS pick_up_location_key,
    DROP_OFF_LOCATION_KEY AS drop_off_location_key,
    LPEP_PICKUP_DATETIME AS pickup_datetime,
    LPEP_DROPOFF_DATETIME AS dropoff_datetime,
    TRIP_DISTANCE AS miles,
    FARE_AMOUNT AS fare,
    TIP_AMOUNT AS tip,
    TOTAL_AMOUNT AS total_paid
FROM ${jobs/green_fact}
UNION ALL
SELECT
    'fhvhv', HVFHS_LICENSE_KEY, PICKUP_DATE_KEY, PICK_UP_LOCATION_KEY, DROP_OFF_LOCATION_KEY,
    PICKUP_DATETIME, DROPOFF_DATETIME, TRIP_MILES, BASE_PASSENGER_FARE, TIPS,
    BASE_PASSENGER_FARE + coalesce(TOLLS, 0) + coalesce(BCF, 0) + coalesce(SALES_TAX, 0)
        + coalesce(CONGESTION_SURCHARGE, 0) + coalesce(AIRPORT_FEE, 0) + coalesce(TIPS, 0)
FROM ${jobs/fhvhv_fact}
