SELECT
    document ->> 'HVFHS_LICENSE_KEY' AS HVFHS_LICENSE_KEY,
    document ->> 'DISPATCHING_BASE_NUM' AS DISPATCHING_BASE_NUM,
    document ->> 'ORIGINATING_BASE_NUM' AS ORIGINATING_BASE_NUM,
    TRY_CAST(document ->> 'REQUEST_DATETIME' AS TIMESTAMP) AS REQUEST_DATETIME,
    TRY_CAST(document ->> 'ON_SCENE_DATETIME' AS TIMESTAMP) AS ON_SCENE_DATETIME,
    TRY_CAST(document ->> 'PICKUP_DATETIME' AS TIMESTAMP) AS PICKUP_DATETIME,
    TRY_CAST(document ->> 'DROPOFF_DATETIME' AS TIMESTAMP) AS DROPOFF_DATETIME,
    TRY_CAST(document ->> 'PICKUP_DATE_KEY' AS DECIMAL(38, 0)) AS PICKUP_DATE_KEY,
    TRY_CAST(document ->> 'DROPOFF_DATE_KEY' AS DECIMAL(38, 0)) AS DROPOFF_DATE_KEY,
    TRY_CAST(document ->> 'REQUEST_DATE_KEY' AS DECIMAL(38, 0)) AS REQUEST_DATE_KEY,
    TRY_CAST(document ->> 'ON_SCENE_DATE_KEY' AS DECIMAL(38, 0)) AS ON_SCENE_DATE_KEY,
    TRY_CAST(document ->> 'PICK_UP_LOCATION_KEY' AS DECIMAL(38, 0)) AS PICK_UP_LOCATION_KEY,
    TRY_CAST(document ->> 'DROP_OFF_LOCATION_KEY' AS DECIMAL(38, 0)) AS DROP_OFF_LOCATION_KEY,
    TRY_CAST(document ->> 'TRIP_MILES' AS DOUBLE) AS TRIP_MILES,
    TRY_CAST(document ->> 'TRIP_TIME' AS DECIMAL(38, 0)) AS TRIP_TIME,
    TRY_CAST(document ->> 'BASE_PASSENGER_FARE' AS DOUBLE) AS BASE_PASSENGER_FARE,
    TRY_CAST(document ->> 'TOLLS' AS DOUBLE) AS TOLLS,
    TRY_CAST(document ->> 'BCF' AS DOUBLE) AS BCF,
    TRY_CAST(document ->> 'SALES_TAX' AS DOUBLE) AS SALES_TAX,
    TRY_CAST(document ->> 'CONGESTION_SURCHARGE' AS DOUBLE) AS CONGESTION_SURCHARGE,
    TRY_CAST(document ->> 'AIRPORT_FEE' AS DOUBLE) AS AIRPORT_FEE,
    TRY_CAST(document ->> 'TIPS' AS DOUBLE) AS TIPS,
    TRY_CAST(document ->> 'DRIVER_PAY' AS DOUBLE) AS DRIVER_PAY,
    document ->> 'SHARED_REQUEST_FLAG' AS SHARED_REQUEST_FLAG,
    document ->> 'SHARED_MATCH_FLAG' AS SHARED_MATCH_FLAG,
    document ->> 'ACCESS_A_RIDE_FLAG' AS ACCESS_A_RIDE_FLAG,
    document ->> 'WAV_REQUEST_FLAG' AS WAV_REQUEST_FLAG,
    document ->> 'WAV_MATCH_FLAG' AS WAV_MATCH_FLAG
FROM ${staging/selected_records}
JOIN ${staging/record_verdicts} USING (dataset, run_date, file_path, row_no)
WHERE dataset = 'fhvhv' AND NOT is_bad
