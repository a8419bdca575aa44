WITH code_lists(dimension, names) AS (
    VALUES
        ('vendor', ['Creative Mobile Technologies, LLC', 'VeriFone Inc.']),
        ('trip_type', ['Street-hail', 'Dispatch']),
        ('rate_code', [
            'Standard rate', 'JFK', 'Newark', 'Nassau or Westchester', 'Negotiated fare',
            'Group ride'
        ]),
        ('payment_type', ['Credit card', 'Cash', 'No charge', 'Dispute', 'Unknown', 'Voided trip']),
        ('license', ['Juno', 'Uber', 'Via', 'Lyft'])
),
built_in AS (
    SELECT dimension, generate_subscripts(names, 1) AS member_key, unnest(names) AS member_name
    FROM code_lists
)
SELECT
    dimension,
    member_key,
    IF(dimension = 'license', 'HV000' || (member_key + 1), member_key::VARCHAR) AS member_code,
    member_name
FROM built_in
UNION ALL
SELECT 'zone', taxi_zone_key, locationid::VARCHAR, nullif(zone_name, '') FROM taxi_zone_dim
UNION ALL
SELECT 'date', date_key, full_date::VARCHAR, nullif(day_name, '') FROM date_dim
