SELECT DISTINCT run_date, file_path, row_no, column_name, dataset
FROM ${staging/record_values}
WHERE is_fault
