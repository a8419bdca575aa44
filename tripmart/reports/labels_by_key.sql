-- The label of every surrogate key, as the input tables and code lists have it.
SELECT dimension, member_key AS key, member_name AS name
FROM ${dimensions/dimension_members}
WHERE dimension NOT IN ('zone', 'date')
UNION ALL
SELECT 'zone', taxi_zone_key, zone_name FROM taxi_zone_dim
UNION ALL
SELECT 'date', date_key, day_name FROM date_dim
