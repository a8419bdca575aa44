WITH counted AS (
    SELECT 'green' AS dataset, source_month, ingest_date, count(*) AS copies,
        dense_rank() OVER (ORDER BY trip) AS trip_no
    FROM (SELECT *, row(*COLUMNS(* EXCLUDE (ingest_date))) AS trip FROM green_trips)
    GROUP BY source_month, ingest_date, trip
    UNION ALL
    SELECT 'fhvhv', source_month, ingest_date, count(*), dense_rank() OVER (ORDER BY trip)
    FROM (SELECT *, row(*COLUMNS(* EXCLUDE (ingest_date))) AS trip FROM fhvhv_trips)
    GROUP BY source_month, ingest_date, trip
),
deliveries AS (
    SELECT
        dataset, source_month, ingest_date,
        lag(ingest_date) OVER in_order AS previous_ingest_date,
        sum(copies)::BIGINT AS delivered,
        coalesce(lag(sum(copies)) OVER in_order, 0)::BIGINT AS delivered_before
    FROM counted
    GROUP BY dataset, source_month, ingest_date
    WINDOW in_order AS (PARTITION BY dataset, source_month ORDER BY ingest_date)
),
compared AS (
    SELECT *, (
        SELECT coalesce(sum(least(newer.copies, older.copies)), 0)::BIGINT
        FROM counted AS newer
        JOIN counted AS older USING (dataset, trip_no)
        WHERE newer.dataset = deliveries.dataset
            AND newer.source_month = deliveries.source_month
            AND newer.ingest_date = deliveries.ingest_date
            AND older.ingest_date = deliveries.previous_ingest_date
    ) AS unchanged
    FROM deliveries
)
SELECT
    * EXCLUDE (delivered_before),
    delivered - unchanged AS added,
    delivered_before - unchanged AS removed
FROM compared
