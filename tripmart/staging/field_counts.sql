WITH records AS (SELECT * FROM ${staging/selected_records} WHERE document IS NOT NULL),
targets AS ${staging/table_columns},
runs AS (SELECT dataset, run_date, count(*) AS records FROM records GROUP BY ALL),
entries AS (
    SELECT
        dataset, run_date,
        unnest(json_keys(document)) AS field_name,
        unnest(json_type(document, '$.*')) AS kind
    FROM records
    UNION ALL
    SELECT dataset, run_date, column_name, NULL FROM runs JOIN targets USING (dataset)
)
SELECT
    dataset, run_date, field_name,
    CASE
        WHEN (dataset, field_name) IN (SELECT (dataset, column_name) FROM targets) THEN 'expected'
        WHEN strlen(field_name) = length(field_name)
            AND (dataset, upper(field_name)) IN (SELECT (dataset, column_name) FROM targets)
            THEN 'wrong_case'
        ELSE 'unknown'
    END AS field_status,
    count(*) FILTER (kind <> 'NULL') AS with_value,
    count(*) FILTER (kind = 'NULL') AS with_null,
    any_value(records) - count(kind) AS absent
FROM entries
JOIN runs USING (dataset, run_date)
GROUP BY dataset, run_date, field_name
