SELECT
    TRY_CAST(document ->> 'VENDOR_KEY' AS DECIMAL(38, 0)) AS VENDOR_KEY,
    TRY_CAST(document ->> 'LPEP_PICKUP_DATE_KEY' AS DECIMAL(38, 0)) AS LPEP_PICKUP_DATE_KEY,
    TRY_CAST(document ->> 'LPEP_DROPOFF_DATE_KEY' AS DECIMAL(38, 0)) AS LPEP_DROPOFF_DATE_KEY,
    TRY_CAST(document ->> 'LPEP_PICKUP_DATETIME' AS TIMESTAMP) AS LPEP_PICKUP_DATETIME,
    TRY_CAST(document ->> 'LPEP_DROPOFF_DATETIME' AS TIMESTAMP) AS LPEP_DROPOFF_DATETIME,
    TRY_CAST(document ->> 'RATE_CODE_KEY' AS DECIMAL(38, 0)) AS RATE_CODE_KEY,
    TRY_CAST(document ->> 'PICK_UP_LOCATION_KEY' AS DECIMAL(38, 0)) AS PICK_UP_LOCATION_KEY,
    TRY_CAST(document ->> 'DROP_OFF_LOCATION_KEY' AS DECIMAL(38, 0)) AS DROP_OFF_LOCATION_KEY,
    TRY_CAST(document ->> 'PAYMENT_TYPE_KEY' AS DECIMAL(38, 0)) AS PAYMENT_TYPE_KEY,
    TRY_CAST(document ->> 'TRIP_TYPE_KEY' AS DECIMAL(38, 0)) AS TRIP_TYPE_KEY,
    TRY_CAST(document ->> 'PASSENGER_COUNT' AS DECIMAL(38, 0)) AS PASSENGER_COUNT,
    TRY_CAST(document ->> 'TRIP_DISTANCE' AS DOUBLE) AS TRIP_DISTANCE,
    document ->> 'STORE_AND_FWD_FLAG' AS STORE_AND_FWD_FLAG,
    TRY_CAST(document ->> 'FARE_AMOUNT' AS DOUBLE) AS FARE_AMOUNT,
    TRY_CAST(document ->> 'EXTRA' AS DOUBLE) AS EXTRA,
    TRY_CAST(document ->> 'EHAIL_FEE' AS DECIMAL(38, 0)) AS EHAIL_FEE,
    TRY_CAST(document ->> 'MTA_TAX' AS DOUBLE) AS MTA_TAX,
    TRY_CAST(document ->> 'TIP_AMOUNT' AS DOUBLE) AS TIP_AMOUNT,
    TRY_CAST(document ->> 'TOLLS_AMOUNT' AS DOUBLE) AS TOLLS_AMOUNT,
    TRY_CAST(document ->> 'IMPROVEMENT_SURCHARGE' AS DOUBLE) AS IMPROVEMENT_SURCHARGE,
    TRY_CAST(document ->> 'TOTAL_AMOUNT' AS DOUBLE) AS TOTAL_AMOUNT
FROM ${staging/selected_records}
JOIN ${staging/record_verdicts} USING (dataset, run_date, file_path, row_no)
WHERE dataset = 'green' AND NOT is_bad
