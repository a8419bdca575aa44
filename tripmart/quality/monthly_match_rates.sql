SELECT
    dataset,
    source_month,
    lookup_name,
    dataset = 'green' OR NOT suffix(lookup_name, 'date') AS drops_trips,
    count(*) AS trips,
    count(*) FILTER (matches = 0) AS unmatched,
    count(*) FILTER (matches > 1) AS multiplied,
    avg((matches > 0)::INT) AS match_rate
FROM ${quality/lookup_values}
GROUP BY ALL
