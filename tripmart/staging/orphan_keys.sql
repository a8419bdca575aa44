WITH used AS (
    SELECT
        dataset, run_date,
        column_name AS key_column,
        IF(column_name = 'HVFHS_LICENSE_KEY', field, TRY_CAST(field AS DECIMAL(38, 0))::VARCHAR)
            AS key_value
    FROM ${staging/record_values}
    QUALIFY NOT bool_or(is_fault) OVER (PARTITION BY run_date, file_path, row_no)
)
SELECT dataset, key_column, key_value, count(*) AS records, min(run_date) AS first_run_date
FROM used
WHERE suffix(key_column, '_KEY') AND key_value IS NOT NULL AND NOT CASE
    WHEN key_column LIKE '%LOCATION%'
        THEN key_value IN (SELECT taxi_zone_key::VARCHAR FROM taxi_zone_dim)
    WHEN key_column LIKE '%DATE%' THEN key_value IN (SELECT date_key::VARCHAR FROM date_dim)
    WHEN key_column IN ('VENDOR_KEY', 'TRIP_TYPE_KEY') THEN key_value IN ('1', '2')
    WHEN key_column = 'HVFHS_LICENSE_KEY' THEN key_value IN ('1', '2', '3', '4')
    ELSE key_value IN ('1', '2', '3', '4', '5', '6')
END
GROUP BY ALL
