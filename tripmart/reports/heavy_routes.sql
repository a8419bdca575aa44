SELECT
    pulocationid,
    dolocationid,
    count(*) AS estimated_trips,
    (sum(count(*)) OVER ())::BIGINT AS all_trips
FROM ${jobs/raw_trips}
WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
GROUP BY pulocationid, dolocationid
QUALIFY estimated_trips * 500 >= all_trips
