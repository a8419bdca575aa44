WITH mentions AS (
    SELECT dispatching_base_num AS spelling, ingest_date, true AS dispatches FROM fhvhv_trips
    UNION ALL
    SELECT originating_base_num, ingest_date, false FROM fhvhv_trips
)
SELECT
    translate(trim(spelling, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
        AS base_num,
    row_number() OVER (ORDER BY min(ingest_date), base_num) AS base_key,
    min(ingest_date) AS first_ingest_date,
    count(*) FILTER (dispatches) AS dispatched,
    count(*) FILTER (NOT dispatches) AS originated
FROM mentions
WHERE base_num <> ''
GROUP BY base_num
