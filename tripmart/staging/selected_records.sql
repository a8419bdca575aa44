-- The records that the loads select, with the payload as a document if it is a JSON object.
SELECT
    regexp_extract(file_path, '^etl/spark/output/(green|fhvhv)_trip/', 1) AS dataset,
    run_date, file_path, row_no,
    CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{') THEN payload END AS document
FROM staged_records
WHERE regexp_matches(file_path, '^etl/spark/output/(green|fhvhv)_trip/')
    AND contains(file_path, 'parquet')
