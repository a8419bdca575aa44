WITH RECURSIVE nodes AS (
    SELECT DISTINCT locationid FROM taxi_zone_dim WHERE locationid IS NOT NULL
),
favourites AS (
    SELECT pulocationid AS locationid, dolocationid AS main_destination
    FROM fhvhv_trips
    WHERE pulocationid <> dolocationid
        AND pulocationid IN (FROM nodes)
        AND dolocationid IN (FROM nodes)
    GROUP BY pulocationid, dolocationid
    QUALIFY 1 = row_number() OVER (PARTITION BY pulocationid ORDER BY count(*) DESC, dolocationid)
),
ties(here, there) AS (
    SELECT locationid, main_destination FROM favourites
    UNION
    SELECT main_destination, locationid FROM favourites
),
reached(locationid, here) AS (
    SELECT locationid, locationid FROM nodes
    UNION
    SELECT locationid, there FROM reached JOIN ties USING (here)
)
SELECT locationid, main_destination, min(here) AS market_id, count(*) AS market_size
FROM reached
LEFT JOIN favourites USING (locationid)
GROUP BY ALL
