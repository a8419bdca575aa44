WITH locations AS (SELECT locationid FROM taxi_zone_dim),
days AS (SELECT full_date FROM date_dim),
classified AS (
    SELECT
        source_month,
        CASE
            WHEN (vendorid IN (1, 2)) IS NOT TRUE THEN 'vendor'
            WHEN (trip_type IN (1, 2)) IS NOT TRUE THEN 'trip_type'
            WHEN (ratecodeid IN (1, 2, 3, 4, 5, 6)) IS NOT TRUE THEN 'rate_code'
            WHEN (payment_type IN (1, 2, 3, 4, 5, 6)) IS NOT TRUE THEN 'payment_type'
            WHEN (pulocationid IN (FROM locations)) IS NOT TRUE THEN 'pickup_zone'
            WHEN (dolocationid IN (FROM locations)) IS NOT TRUE THEN 'dropoff_zone'
            WHEN (lpep_pickup_datetime::DATE IN (FROM days)) IS NOT TRUE THEN 'pickup_date'
            WHEN (lpep_dropoff_datetime::DATE IN (FROM days)) IS NOT TRUE THEN 'dropoff_date'
            ELSE 'accepted'
        END AS outcome
    FROM green_trips
)
SELECT source_month, outcome, count(*) AS trips FROM classified GROUP BY ALL
