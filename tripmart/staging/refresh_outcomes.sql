WITH runs AS (
    SELECT dataset, run_date, count(*) AS records, count(*) FILTER (is_bad) AS bad_records
    FROM ${staging/record_verdicts}
    GROUP BY ALL
)
SELECT
    *,
    IF(bad_records = 0, 'loaded', 'refused') AS outcome,
    coalesce(arg_max(records, run_date) FILTER (bad_records = 0) OVER so_far, 0) AS table_rows,
    max(run_date) FILTER (bad_records = 0) OVER so_far AS serving_run_date
FROM runs
WINDOW so_far AS (PARTITION BY dataset ORDER BY run_date)
