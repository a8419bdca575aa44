WITH months AS (
    SELECT
        dataset, source_month,
        date_trunc('month', pickup_datetime)::DATE AS pickup_month,
        datediff('month', pickup_datetime::DATE, source_month)::INTEGER AS months_late,
        count(*) AS trips
    FROM ${jobs/raw_trips}
    GROUP BY ALL
)
SELECT *, trips / sum(trips) OVER (PARTITION BY dataset, source_month) AS trip_share FROM months
