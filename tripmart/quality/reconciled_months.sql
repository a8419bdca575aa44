WITH raw AS (
    SELECT
        'green' AS dataset, lpep_pickup_datetime AS pickup_datetime, fare_amount AS fare,
        IF(
            vendorid IN (1, 2) AND trip_type IN (1, 2)
                AND ratecodeid IN (1, 2, 3, 4, 5, 6) AND payment_type IN (1, 2, 3, 4, 5, 6),
            1, 0
        )
        * (SELECT count(*) FROM taxi_zone_dim WHERE locationid = pulocationid)
        * (SELECT count(*) FROM taxi_zone_dim WHERE locationid = dolocationid)
        * (SELECT count(*) FROM date_dim WHERE full_date = lpep_pickup_datetime::DATE)
        * (SELECT count(*) FROM date_dim WHERE full_date = lpep_dropoff_datetime::DATE) AS copies
    FROM green_trips
    UNION ALL
    SELECT
        'fhvhv', pickup_datetime, base_passenger_fare,
        IF(hvfhs_license_num IN ('HV0002', 'HV0003', 'HV0004', 'HV0005'), 1, 0)
        * (SELECT count(*) FROM taxi_zone_dim WHERE locationid = pulocationid)
        * (SELECT count(*) FROM taxi_zone_dim WHERE locationid = dolocationid)
        * (SELECT greatest(count(*), 1) FROM date_dim WHERE full_date = request_datetime::DATE)
        * (SELECT greatest(count(*), 1) FROM date_dim WHERE full_date = on_scene_datetime::DATE)
        * (SELECT greatest(count(*), 1) FROM date_dim WHERE full_date = pickup_datetime::DATE)
        * (SELECT greatest(count(*), 1) FROM date_dim WHERE full_date = dropoff_datetime::DATE)
    FROM fhvhv_trips
)
SELECT
    dataset,
    date_trunc('month', pickup_datetime)::DATE AS pickup_month,
    count(*) AS raw_rows,
    count(*) FILTER (copies = 0) AS dropped_rows,
    sum(greatest(copies - 1, 0))::BIGINT AS extra_rows,
    sum(copies)::BIGINT AS fact_rows,
    coalesce(round(sum(fare) FILTER (isfinite(fare)), 2), 0) AS raw_fare,
    coalesce(round(sum(fare) FILTER (isfinite(fare) AND copies = 0), 2), 0) AS dropped_fare,
    coalesce(round(sum(fare * copies) FILTER (isfinite(fare)), 2), 0) AS fact_fare
FROM raw
GROUP BY ALL
