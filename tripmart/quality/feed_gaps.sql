SELECT
    hvfhs_license_num,
    lag(pickup_datetime) OVER (PARTITION BY hvfhs_license_num ORDER BY pickup_datetime)
        AS gap_start,
    pickup_datetime AS gap_end,
    datediff('microsecond', gap_start, gap_end) / 1e6 AS gap_seconds
FROM fhvhv_trips
WHERE hvfhs_license_num IN ('HV0002', 'HV0003', 'HV0004', 'HV0005')
    AND year(pickup_datetime) = year(source_month)
    AND month(pickup_datetime) = month(source_month)
QUALIFY gap_seconds > 3600
