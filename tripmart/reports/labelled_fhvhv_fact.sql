WITH labels AS ${reports/labels_by_key}
SELECT
    COLUMNS(lambda name: NOT suffix(name, '_KEY')),
    (SELECT name FROM labels WHERE dimension = 'license' AND key = HVFHS_LICENSE_KEY)
        AS LICENSE_LABEL,
    (SELECT name FROM labels WHERE dimension = 'zone' AND key = PICK_UP_LOCATION_KEY)
        AS PICKUP_ZONE_LABEL,
    (SELECT name FROM labels WHERE dimension = 'zone' AND key = DROP_OFF_LOCATION_KEY)
        AS DROPOFF_ZONE_LABEL,
    (SELECT name FROM labels WHERE dimension = 'date' AND key = REQUEST_DATE_KEY)
        AS REQUEST_DATE_LABEL,
    (SELECT name FROM labels WHERE dimension = 'date' AND key = ON_SCENE_DATE_KEY)
        AS ON_SCENE_DATE_LABEL,
    (SELECT name FROM labels WHERE dimension = 'date' AND key = PICKUP_DATE_KEY)
        AS PICKUP_DATE_LABEL,
    (SELECT name FROM labels WHERE dimension = 'date' AND key = DROPOFF_DATE_KEY)
        AS DROPOFF_DATE_LABEL
FROM ${jobs/fhvhv_fact}
