WITH placed AS (
    SELECT
        date_trunc('month', pickup_datetime)::DATE AS pickup_month,
        base_passenger_fare AS fare,
        coalesce(
            (
                SELECT [borough, service_zone] FROM zone_changes
                WHERE locationid = pulocationid AND effective_date <= pickup_datetime::DATE
                ORDER BY effective_date DESC, change_id DESC
                LIMIT 1
            ),
            (
                SELECT [borough, service_zone] FROM taxi_zone_dim
                WHERE locationid = pulocationid
                ORDER BY taxi_zone_key
                LIMIT 1
            )
        ) AS area
    FROM fhvhv_trips
    WHERE pickup_datetime IS NOT NULL
)
SELECT
    pickup_month,
    area[1] AS borough,
    area[2] AS service_zone,
    count(*) AS trips,
    coalesce(round(sum(fare) FILTER (isfinite(fare)), 2), 0) AS fare
FROM placed
GROUP BY ALL
