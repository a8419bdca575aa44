WITH cells AS (
    SELECT 'green' AS dataset, *
    FROM (
        SELECT source_month, COLUMNS(* EXCLUDE (source_month, ingest_date))::VARCHAR
        FROM green_trips
    )
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (source_month))))
    UNION ALL
    SELECT 'fhvhv', *
    FROM (
        SELECT source_month, COLUMNS(* EXCLUDE (source_month, ingest_date))::VARCHAR
        FROM fhvhv_trips
    )
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (source_month))))
),
kinds AS (
    SELECT column_name, column_type FROM (DESCRIBE green_trips)
    UNION
    SELECT column_name, column_type FROM (DESCRIBE fhvhv_trips)
),
typed AS (
    SELECT
        *,
        IF(column_type IN ('DOUBLE', 'BIGINT', 'INTEGER'), TRY_CAST(cell AS DOUBLE), NULL)
            AS number,
        IF(column_type = 'TIMESTAMP', TRY_CAST(cell AS TIMESTAMP), NULL) AS moment
    FROM cells
    JOIN kinds USING (column_name)
)
SELECT
    dataset, source_month, column_name,
    count(*) AS row_count,
    count(*) - count(cell) AS null_count,
    count(DISTINCT CASE WHEN number = 0 THEN '0' WHEN isnan(number) THEN 'nan' ELSE cell END)
        AS distinct_count,
    min(number) FILTER (isfinite(number)) AS min_number,
    max(number) FILTER (isfinite(number)) AS max_number,
    min(moment) AS min_time,
    max(moment) AS max_time,
    (max(length(cell)) FILTER (column_type = 'VARCHAR'))::INTEGER AS max_length
FROM typed
GROUP BY ALL
