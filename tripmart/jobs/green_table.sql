WITH whole AS (
    SELECT
        COLUMNS('_KEY$|^EHAIL_FEE$')::DECIMAL(38, 0),
        IF(isfinite(PASSENGER_COUNT), round(PASSENGER_COUNT), NULL)::DECIMAL(38, 0)
            AS PASSENGER_COUNT,
        COLUMNS('DATETIME|FLAG|DISTANCE|AMOUNT|EXTRA|TAX|SURCHARGE')
    FROM ${jobs/green_fact}
)
SELECT
    VENDOR_KEY, LPEP_PICKUP_DATE_KEY, LPEP_DROPOFF_DATE_KEY, LPEP_PICKUP_DATETIME,
    LPEP_DROPOFF_DATETIME, RATE_CODE_KEY, PICK_UP_LOCATION_KEY, DROP_OFF_LOCATION_KEY,
    PAYMENT_TYPE_KEY, TRIP_TYPE_KEY, PASSENGER_COUNT, TRIP_DISTANCE, STORE_AND_FWD_FLAG,
    FARE_AMOUNT, EXTRA, EHAIL_FEE, MTA_TAX, TIP_AMOUNT, TOLLS_AMOUNT, IMPROVEMENT_SURCHARGE,
    TOTAL_AMOUNT
FROM whole
