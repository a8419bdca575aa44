SELECT
    source_month,
    ingest_date,
    count(*) AS trips,
    count(*) FILTER (outcome <> 'accepted') AS rejected,
    rejected / trips AS rejected_share,
    rejected > trips / 20 AS alert
FROM ${quality/classified_fhvhv_trips}
GROUP BY source_month, ingest_date
