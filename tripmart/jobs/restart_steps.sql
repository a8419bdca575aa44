WITH steps AS (
    SELECT *, unnest(['land', 'transform', 'load']) AS step_name FROM ${jobs/run_summary}
)
SELECT
    dataset,
    step_name,
    IF(step_name = 'land', raw_rows, fact_rows) AS rows_out,
    IF(dataset = 'fhvhv' AND step_name = 'load', 2, 1) AS finished_in_run
FROM steps
