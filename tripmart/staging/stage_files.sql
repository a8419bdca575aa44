SELECT
    run_date,
    file_path,
    CASE
        WHEN starts_with(file_path, 'etl/spark/output/green_trip/') THEN 'green_stage'
        WHEN starts_with(file_path, 'etl/spark/output/fhvhv_trip/') THEN 'fhvhv_stage'
    END AS stage_name,
    stage_name IS NOT NULL AND contains(file_path, 'parquet') AS selected,
    count(*) AS records
FROM staged_records
GROUP BY run_date, file_path
