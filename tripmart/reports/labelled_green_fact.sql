WITH labels AS ${reports/labels_by_key}
SELECT
    COLUMNS(lambda name: NOT suffix(name, '_KEY')),
    (SELECT name FROM labels WHERE dimension = 'vendor' AND key = VENDOR_KEY) AS VENDOR_LABEL,
    (SELECT name FROM labels WHERE dimension = 'trip_type' AND key = TRIP_TYPE_KEY)
        AS TRIP_TYPE_LABEL,
    (SELECT name FROM labels WHERE dimension = 'rate_code' AND key = RATE_CODE_KEY)
        AS RATE_CODE_LABEL,
    (SELECT name FROM labels WHERE dimension = 'payment_type' AND key = PAYMENT_TYPE_KEY)
        AS PAYMENT_TYPE_LABEL,
    (SELECT name FROM labels WHERE dimension = 'zone' AND key = PICK_UP_LOCATION_KEY)
        AS PICKUP_ZONE_LABEL,
    (SELECT name FROM labels WHERE dimension = 'zone' AND key = DROP_OFF_LOCATION_KEY)
        AS DROPOFF_ZONE_LABEL,
    (SELECT name FROM labels WHERE dimension = 'date' AND key = LPEP_PICKUP_DATE_KEY)
        AS PICKUP_DATE_LABEL,
    (SELECT name FROM labels WHERE dimension = 'date' AND key = LPEP_DROPOFF_DATE_KEY)
        AS DROPOFF_DATE_LABEL
FROM ${jobs/green_fact}
