-- One row per trip and lookup, with the value as text and the dimension rows that it matches.
WITH green AS (
    SELECT
        *,
        list_position([1, 2], vendorid) AS provider_key,
        lpep_pickup_datetime::DATE AS pickup_date
    FROM green_trips
),
green_codes AS (
    SELECT
        source_month, ingest_date, provider_key, pickup_date,
        unnest(['trip_type', 'rate_code', 'payment_type']) AS lookup_name,
        unnest([trip_type, ratecodeid, payment_type]) AS code
    FROM green
),
presented AS (
    SELECT
        'green' AS dataset, source_month, ingest_date, provider_key, pickup_date, lookup_name,
        CASE
            WHEN code = TRY_CAST(code AS BIGINT) THEN TRY_CAST(code AS BIGINT)::VARCHAR
            WHEN code IS NOT NULL THEN 'invalid'
        END AS raw_value
    FROM green_codes
    UNION ALL
    SELECT
        'green', source_month, ingest_date, provider_key, pickup_date,
        unnest(['vendor', 'pickup_zone', 'dropoff_zone', 'pickup_date', 'dropoff_date']),
        unnest([
            vendorid::VARCHAR, pulocationid::VARCHAR, dolocationid::VARCHAR,
            lpep_pickup_datetime::DATE::VARCHAR, lpep_dropoff_datetime::DATE::VARCHAR
        ])
    FROM green
    UNION ALL
    SELECT
        'fhvhv', source_month, ingest_date,
        list_position(['HV0002', 'HV0003', 'HV0004', 'HV0005'], hvfhs_license_num),
        pickup_datetime::DATE,
        unnest([
            'license', 'pickup_zone', 'dropoff_zone',
            'request_date', 'on_scene_date', 'pickup_date', 'dropoff_date'
        ]),
        unnest([
            hvfhs_license_num, pulocationid::VARCHAR, dolocationid::VARCHAR,
            request_datetime::DATE::VARCHAR, on_scene_datetime::DATE::VARCHAR,
            pickup_datetime::DATE::VARCHAR, dropoff_datetime::DATE::VARCHAR
        ])
    FROM fhvhv_trips
),
listed AS (
    SELECT dimension, member_code, count(*) AS listings
    FROM ${dimensions/dimension_members}
    GROUP BY ALL
)
SELECT presented.*, coalesce(listings, 0) AS matches
FROM presented
LEFT JOIN listed ON member_code = raw_value AND suffix(lookup_name, dimension)
