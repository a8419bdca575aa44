WITH priced AS (
    SELECT pulocationid, dolocationid, hvfhs_license_num, pickup_datetime, base_passenger_fare
    FROM fhvhv_trips
    WHERE isfinite(base_passenger_fare) AND base_passenger_fare > 0
),
routes AS (
    SELECT
        pulocationid, dolocationid,
        count(*) AS route_trips,
        list_sort(list(base_passenger_fare))[(count(*) + 1) // 2] AS median_fare
    FROM priced
    GROUP BY ALL
)
SELECT
    *,
    CASE
        WHEN base_passenger_fare > 2 * median_fare THEN 'high'
        WHEN base_passenger_fare < median_fare / 2 THEN 'low'
    END AS direction
FROM priced
JOIN routes USING (pulocationid, dolocationid)
WHERE route_trips >= 5 AND direction IS NOT NULL
