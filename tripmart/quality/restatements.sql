WITH amounts AS (
    SELECT
        'green' AS dataset, source_month, ingest_date, vendorid::VARCHAR AS provider,
        lpep_pickup_datetime AS trip_start, lpep_dropoff_datetime AS trip_end,
        pulocationid, dolocationid, column_name, amount
    FROM green_trips UNPIVOT INCLUDE NULLS (
        amount FOR column_name IN (
            fare_amount, extra, mta_tax, tip_amount, tolls_amount, ehail_fee,
            improvement_surcharge, congestion_surcharge, total_amount
        )
    )
    UNION ALL
    SELECT
        'fhvhv', source_month, ingest_date, hvfhs_license_num, pickup_datetime, dropoff_datetime,
        pulocationid, dolocationid, column_name, amount
    FROM fhvhv_trips UNPIVOT INCLUDE NULLS (
        amount FOR column_name IN (
            base_passenger_fare, tolls, bcf, sales_tax, congestion_surcharge, airport_fee, tips,
            driver_pay
        )
    )
),
deliveries AS (
    SELECT
        *, lag(ingest_date) OVER (PARTITION BY dataset, source_month ORDER BY ingest_date) AS before
    FROM (SELECT DISTINCT dataset, source_month, ingest_date FROM amounts)
),
trips AS (
    SELECT * EXCLUDE (amount, cents), greatest(max(cents), 0) + least(min(cents), 0) AS cents
    FROM (SELECT *, IF(isfinite(amount), round_even(amount * 100, 0), 0) AS cents FROM amounts)
    JOIN deliveries USING (dataset, source_month, ingest_date)
    GROUP BY ALL
)
SELECT
    dataset, source_month, newer.ingest_date, column_name,
    count(*) AS trips_compared,
    count(*) FILTER (newer.cents <> older.cents) AS trips_changed,
    sum(newer.cents - older.cents) / 100 AS net_change
FROM trips AS newer
JOIN trips AS older USING (
    dataset, source_month, provider, trip_start, trip_end, pulocationid, dolocationid, column_name
)
WHERE newer.before = older.ingest_date
GROUP BY ALL
