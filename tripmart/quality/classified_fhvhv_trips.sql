WITH locations AS (SELECT locationid FROM taxi_zone_dim)
SELECT
    *,
    CASE
        WHEN (hvfhs_license_num IN ('HV0002', 'HV0003', 'HV0004', 'HV0005')) IS NOT TRUE
            THEN 'license'
        WHEN (pulocationid IN (FROM locations)) IS NOT TRUE THEN 'pickup_zone'
        WHEN (dolocationid IN (FROM locations)) IS NOT TRUE THEN 'dropoff_zone'
        ELSE 'accepted'
    END AS outcome
FROM fhvhv_trips
