WITH states AS (
    SELECT locationid, NULL::DATE AS valid_from, borough, zone_name, service_zone
    FROM taxi_zone_dim
    QUALIFY taxi_zone_key = min(taxi_zone_key) OVER (PARTITION BY locationid)
    UNION ALL
    SELECT locationid, effective_date, borough, zone_name, service_zone
    FROM zone_changes
    WHERE effective_date IS NOT NULL
    QUALIFY change_id = max(change_id) OVER (PARTITION BY locationid, effective_date)
),
versions AS (
    SELECT *
    FROM states
    WHERE locationid IS NOT NULL
    QUALIFY [borough, zone_name, service_zone] IS DISTINCT FROM
        lag([borough, zone_name, service_zone])
            OVER (PARTITION BY locationid ORDER BY valid_from NULLS FIRST)
)
SELECT
    locationid,
    (row_number() OVER in_time)::INTEGER AS version_no,
    borough, zone_name, service_zone, valid_from,
    lead(valid_from) OVER in_time AS valid_to,
    valid_to IS NULL AS is_current
FROM versions
WINDOW in_time AS (PARTITION BY locationid ORDER BY valid_from NULLS FIRST)
