SELECT
    CAST(vendorid AS INTEGER) AS VENDOR_KEY,
    pickup_day.date_key AS LPEP_PICKUP_DATE_KEY,
    dropoff_day.date_key AS LPEP_DROPOFF_DATE_KEY,
    origin.taxi_zone_key AS PICK_UP_LOCATION_KEY,
    destination.taxi_zone_key AS DROP_OFF_LOCATION_KEY,
    CAST(ratecodeid AS INTEGER) AS RATE_CODE_KEY,
    CAST(trip_type AS INTEGER) AS TRIP_TYPE_KEY,
    CAST(payment_type AS INTEGER) AS PAYMENT_TYPE_KEY,
    lpep_pickup_datetime AS LPEP_PICKUP_DATETIME,
    lpep_dropoff_datetime AS LPEP_DROPOFF_DATETIME,
    store_and_fwd_flag AS STORE_AND_FWD_FLAG,
    passenger_count AS PASSENGER_COUNT,
    trip_distance AS TRIP_DISTANCE,
    fare_amount AS FARE_AMOUNT,
    extra AS EXTRA,
    mta_tax AS MTA_TAX,
    ehail_fee AS EHAIL_FEE,
    improvement_surcharge AS IMPROVEMENT_SURCHARGE,
    tip_amount AS TIP_AMOUNT,
    tolls_amount AS TOLLS_AMOUNT,
    total_amount AS TOTAL_AMOUNT
FROM green_trips
JOIN taxi_zone_dim AS origin ON origin.locationid = pulocationid
JOIN taxi_zone_dim AS destination ON destination.locationid = dolocationid
JOIN date_dim AS pickup_day ON pickup_day.full_date = lpep_pickup_datetime::DATE
JOIN date_dim AS dropoff_day ON dropoff_day.full_date = lpep_dropoff_datetime::DATE
WHERE vendorid IN (1, 2)
    AND trip_type IN (1, 2)
    AND ratecodeid IN (1, 2, 3, 4, 5, 6)
    AND payment_type IN (1, 2, 3, 4, 5, 6)
