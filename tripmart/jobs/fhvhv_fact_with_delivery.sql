SELECT
    CAST(list_position(['HV0002', 'HV0003', 'HV0004', 'HV0005'], hvfhs_license_num) AS INTEGER)
        AS HVFHS_LICENSE_KEY,
    origin.taxi_zone_key AS PICK_UP_LOCATION_KEY,
    destination.taxi_zone_key AS DROP_OFF_LOCATION_KEY,
    request_day.date_key AS REQUEST_DATE_KEY,
    on_scene_day.date_key AS ON_SCENE_DATE_KEY,
    pickup_day.date_key AS PICKUP_DATE_KEY,
    dropoff_day.date_key AS DROPOFF_DATE_KEY,
    pickup_datetime AS PICKUP_DATETIME,
    dropoff_datetime AS DROPOFF_DATETIME,
    request_datetime AS REQUEST_DATETIME,
    on_scene_datetime AS ON_SCENE_DATETIME,
    dispatching_base_num AS DISPATCHING_BASE_NUM,
    originating_base_num AS ORIGINATING_BASE_NUM,
    trip_miles AS TRIP_MILES,
    trip_time AS TRIP_TIME,
    base_passenger_fare AS BASE_PASSENGER_FARE,
    tolls AS TOLLS,
    bcf AS BCF,
    sales_tax AS SALES_TAX,
    congestion_surcharge AS CONGESTION_SURCHARGE,
    airport_fee AS AIRPORT_FEE,
    tips AS TIPS,
    driver_pay AS DRIVER_PAY,
    shared_request_flag AS SHARED_REQUEST_FLAG,
    shared_match_flag AS SHARED_MATCH_FLAG,
    access_a_ride_flag AS ACCESS_A_RIDE_FLAG,
    wav_request_flag AS WAV_REQUEST_FLAG,
    wav_match_flag AS WAV_MATCH_FLAG,
    source_month AS SOURCE_MONTH,
    ingest_date AS INGEST_DATE
FROM fhvhv_trips
JOIN taxi_zone_dim AS origin ON origin.locationid = pulocationid
JOIN taxi_zone_dim AS destination ON destination.locationid = dolocationid
LEFT JOIN date_dim AS request_day ON request_day.full_date = request_datetime::DATE
LEFT JOIN date_dim AS on_scene_day ON on_scene_day.full_date = on_scene_datetime::DATE
LEFT JOIN date_dim AS pickup_day ON pickup_day.full_date = pickup_datetime::DATE
LEFT JOIN date_dim AS dropoff_day ON dropoff_day.full_date = dropoff_datetime::DATE
WHERE hvfhs_license_num IN ('HV0002', 'HV0003', 'HV0004', 'HV0005')
