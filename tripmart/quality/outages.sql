WITH dated AS (
    SELECT dataset, provider_key, lookup_name, 'pickup' AS dated_by, pickup_date AS day, matches
    FROM ${quality/lookup_values}
    WHERE provider_key IS NOT NULL AND pickup_date IN (SELECT full_date FROM date_dim)
    UNION ALL
    SELECT dataset, provider_key, lookup_name, 'landing', ingest_date, matches
    FROM ${quality/lookup_values}
    WHERE provider_key IS NOT NULL AND lookup_name = 'pickup_date'
    UNION ALL
    SELECT dataset, 0, lookup_name, 'landing', ingest_date, matches
    FROM ${quality/lookup_values}
    WHERE lookup_name IN ('vendor', 'license')
),
days AS (
    SELECT * EXCLUDE (matches), count(*) AS trips, count(*) FILTER (matches = 0) AS unmatched
    FROM dated
    GROUP BY ALL
),
bad_days AS (
    SELECT *, quantile_disc(unmatched / trips, 0.5) OVER feed AS usual_share
    FROM days
    WINDOW feed AS (PARTITION BY dataset, provider_key, lookup_name, dated_by)
    QUALIFY unmatched >= 5
        AND unmatched / trips - usual_share >= IF(dated_by = 'pickup', 0.3, 0.03)
),
starts AS (
    SELECT dataset, provider_key, lookup_name, day FROM bad_days
    EXCEPT
    SELECT dataset, provider_key, lookup_name, day + 1 FROM bad_days
)
SELECT
    dataset, nullif(provider_key, 0) AS provider_key, lookup_name, dated_by, first_day,
    max(day) AS last_day,
    sum(trips)::BIGINT AS trips,
    sum(unmatched)::BIGINT AS unmatched,
    usual_share
FROM bad_days
ASOF JOIN (SELECT *, day AS first_day FROM starts) USING (dataset, provider_key, lookup_name, day)
GROUP BY ALL
