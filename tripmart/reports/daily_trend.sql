WITH totals AS (
    SELECT dataset, full_date, count(*) AS trips, sum(fare) FILTER (isfinite(fare)) AS fare
    FROM ${jobs/conformed_trips}
    JOIN date_dim ON date_key = pickup_date_key
    GROUP BY ALL
),
days AS (
    SELECT dataset, full_date, coalesce(trips, 0) AS trips, coalesce(round(fare, 2), 0) AS fare
    FROM (SELECT DISTINCT unnest(['green', 'fhvhv']) AS dataset, full_date FROM date_dim)
    LEFT JOIN totals USING (dataset, full_date)
    WHERE full_date IS NOT NULL
)
SELECT
    *,
    (
        SELECT sum(earlier.trips)::BIGINT FROM days AS earlier
        WHERE earlier.dataset = days.dataset
            AND earlier.full_date BETWEEN days.full_date - 6 AND days.full_date
    ) AS trips_7d,
    trips - (
        SELECT earlier.trips FROM days AS earlier
        WHERE earlier.dataset = days.dataset AND earlier.full_date = days.full_date - 7
    ) AS week_change
FROM days
