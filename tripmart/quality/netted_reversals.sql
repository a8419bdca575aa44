WITH grouped AS (
    SELECT
        vendorid, lpep_pickup_datetime, lpep_dropoff_datetime, pulocationid, dolocationid,
        abs(total_amount) AS amount,
        count(*) FILTER (total_amount > 0) AS charges,
        count(*) FILTER (total_amount < 0) AS reversals
    FROM green_trips
    WHERE isfinite(total_amount)
    GROUP BY ALL
)
SELECT
    *,
    least(charges, reversals) AS cancelled,
    reversals - cancelled AS open_reversals,
    amount * (charges - reversals) AS net_amount
FROM grouped
WHERE reversals > 0
