WITH compared AS (
    SELECT *, min(file_path) OVER (PARTITION BY dataset, run_date, payload) AS first_path
    FROM ${staging/selected_records}
    JOIN staged_records USING (run_date, file_path, row_no)
    WHERE payload IS NOT NULL
)
SELECT dataset, run_date, file_path, first_path AS also_in, count(*) AS repeated_records
FROM compared
WHERE file_path <> first_path
GROUP BY ALL
