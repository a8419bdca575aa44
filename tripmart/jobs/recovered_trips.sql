-- The green fact under the edited zones, less the trips between zones that were listed before.
WITH edited AS MATERIALIZED ${dimensions/edited_zones}
SELECT *
FROM (WITH taxi_zone_dim AS (SELECT * FROM edited) SELECT * FROM ${jobs/green_fact})
WHERE greatest(PICK_UP_LOCATION_KEY, DROP_OFF_LOCATION_KEY)
    IN (SELECT taxi_zone_key FROM edited WHERE change_kind = 'inserted')
