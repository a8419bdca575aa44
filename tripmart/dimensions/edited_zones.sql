WITH edits AS (
    SELECT locationid, borough, zone_name, service_zone
    FROM zone_changes
    WHERE locationid IS NOT NULL AND effective_date IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY locationid ORDER BY effective_date DESC, change_id DESC
    )
)
SELECT
    zone.taxi_zone_key,
    edits.*,
    IF(
        zone.borough IS NOT DISTINCT FROM edits.borough
            AND zone.zone_name IS NOT DISTINCT FROM edits.zone_name
            AND zone.service_zone IS NOT DISTINCT FROM edits.service_zone,
        'unchanged',
        'updated'
    ) AS change_kind
FROM taxi_zone_dim AS zone
JOIN edits USING (locationid)
UNION ALL
SELECT taxi_zone_key, locationid, borough, zone_name, service_zone, 'unchanged'
FROM taxi_zone_dim
ANTI JOIN edits USING (locationid)
UNION ALL
SELECT
    (SELECT coalesce(max(taxi_zone_key), 0) FROM taxi_zone_dim)
        + row_number() OVER (ORDER BY locationid),
    *,
    'inserted'
FROM edits
ANTI JOIN taxi_zone_dim USING (locationid)
