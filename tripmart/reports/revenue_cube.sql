SELECT
    VENDOR_KEY AS vendor_key,
    TRIP_TYPE_KEY AS trip_type_key,
    RATE_CODE_KEY AS rate_code_key,
    PAYMENT_TYPE_KEY AS payment_type_key,
    count(*) AS trips,
    coalesce(round(sum(FARE_AMOUNT) FILTER (isfinite(FARE_AMOUNT)), 2), 0) AS fare,
    coalesce(round(sum(TIP_AMOUNT) FILTER (isfinite(TIP_AMOUNT)), 2), 0) AS tips,
    coalesce(round(sum(TOTAL_AMOUNT) FILTER (isfinite(TOTAL_AMOUNT)), 2), 0) AS total
FROM ${jobs/green_fact}
GROUP BY CUBE (VENDOR_KEY, TRIP_TYPE_KEY, RATE_CODE_KEY, PAYMENT_TYPE_KEY)
HAVING count(*) > 0
