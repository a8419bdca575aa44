WITH typed AS (
    SELECT
        HVFHS_LICENSE_KEY::VARCHAR AS HVFHS_LICENSE_KEY,
        COLUMNS('(DATE|LOCATION)_KEY$|^TRIP_TIME$')::DECIMAL(38, 0),
        COLUMNS(lambda name: NOT suffix(name, '_KEY') AND name <> 'TRIP_TIME')
    FROM ${jobs/fhvhv_fact}
)
SELECT
    HVFHS_LICENSE_KEY, DISPATCHING_BASE_NUM, ORIGINATING_BASE_NUM, REQUEST_DATETIME,
    ON_SCENE_DATETIME, PICKUP_DATETIME, DROPOFF_DATETIME, PICKUP_DATE_KEY, DROPOFF_DATE_KEY,
    REQUEST_DATE_KEY, ON_SCENE_DATE_KEY, PICK_UP_LOCATION_KEY, DROP_OFF_LOCATION_KEY, TRIP_MILES,
    TRIP_TIME, BASE_PASSENGER_FARE, TOLLS, BCF, SALES_TAX, CONGESTION_SURCHARGE, AIRPORT_FEE, TIPS,
    DRIVER_PAY, SHARED_REQUEST_FLAG, SHARED_MATCH_FLAG, ACCESS_A_RIDE_FLAG, WAV_REQUEST_FLAG,
    WAV_MATCH_FLAG
FROM typed
