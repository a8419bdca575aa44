-- The names and types of both warehouse tables' columns.
SELECT 'green' AS dataset, column_name, column_type
FROM (DESCRIBE SELECT * FROM ${jobs/green_table})
UNION ALL
SELECT 'fhvhv', column_name, column_type
FROM (DESCRIBE SELECT * FROM ${jobs/fhvhv_table})
