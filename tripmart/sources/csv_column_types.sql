WITH cells AS (
    SELECT
        'taxi_zone_dim' AS source_table,
        unnest([taxi_zone_key::VARCHAR, locationid::VARCHAR, borough, zone_name, service_zone])
            AS cell,
        unnest([1, 2, 3, 4, 5]) AS ordinal
    FROM taxi_zone_dim
    UNION ALL
    SELECT
        'date_dim',
        unnest([date_key::VARCHAR, full_date::VARCHAR, day_name, is_holiday::VARCHAR]),
        unnest([1, 2, 3, 4])
    FROM date_dim
),
headers(source_table, names) AS (
    VALUES
        ('taxi_zone_dim', ['taxi_zone_key', 'locationid', 'borough', 'zone_name', 'service_zone']),
        ('date_dim', ['date_key', 'full_date', 'day_name', 'is_holiday'])
),
headings AS (
    SELECT
        source_table,
        unnest(names) AS column_name,
        generate_subscripts(names, 1)::INTEGER AS ordinal
    FROM headers
)
SELECT
    source_table, column_name, ordinal,
    CASE
        WHEN bool_and(regexp_full_match(cell, '[+-]?\d+')) THEN 'integer'
        WHEN bool_and(regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')) THEN 'float'
        WHEN bool_and(lower(cell) IN ('true', 'false')) THEN 'boolean'
        WHEN bool_and(regexp_full_match(cell, '\d{4}-\d\d-\d\d')) THEN 'date'
        ELSE 'text'
    END AS inferred_type,
    count(cell) AS filled_rows
FROM headings
LEFT JOIN (SELECT * FROM cells WHERE cell <> '') USING (source_table, ordinal)
GROUP BY ALL
