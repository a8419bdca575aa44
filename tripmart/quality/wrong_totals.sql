WITH summed AS (
    SELECT
        vendorid, lpep_pickup_datetime, pulocationid,
        IF(isfinite(total_amount), total_amount, NULL) AS total_amount,
        round(coalesce(list_sum(list_filter(
            [
                fare_amount, extra, mta_tax, tip_amount, tolls_amount, ehail_fee,
                improvement_surcharge, congestion_surcharge
            ],
            lambda charge: isfinite(charge)
        )), 0), 2) AS charges
    FROM green_trips
)
SELECT *, round(total_amount - charges, 2) AS difference
FROM summed
WHERE difference IS DISTINCT FROM 0
