-- One row per selected record and table column, with the field's text and whether it converts.
WITH fields AS (
    SELECT *, json_extract_string(document, '$.' || column_name) AS field
    FROM ${staging/selected_records}
    JOIN ${staging/table_columns} USING (dataset)
),
forms AS (
    SELECT
        *,
        regexp_full_match(field, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?') AS is_number,
        regexp_full_match(field, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?')
            AS is_time
    FROM fields
)
SELECT
    dataset, run_date, file_path, row_no, field,
    IF(document IS NULL, '*', column_name) AS column_name,
    document IS NULL OR field IS NOT NULL AND CASE column_type
        WHEN 'VARCHAR' THEN true
        WHEN 'TIMESTAMP' THEN is_time AND year(TRY_CAST(field AS TIMESTAMP)) > 0
        WHEN 'DOUBLE' THEN is_number AND isfinite(TRY_CAST(field AS DOUBLE))
        ELSE is_number AND TRY_CAST(field AS DECIMAL(38, 0)) IS NOT NULL
    END IS NOT TRUE AS is_fault
FROM forms
