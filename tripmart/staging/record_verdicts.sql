SELECT dataset, run_date, file_path, row_no, bool_or(is_fault) AS is_bad
FROM ${staging/record_values}
GROUP BY ALL
