WITH flags AS (
    SELECT
        date_trunc('month', PICKUP_DATETIME)::DATE AS pickup_month,
        HVFHS_LICENSE_KEY AS hvfhs_license_key,
        unnest(['shared', 'wav']) AS service,
        coalesce(unnest([SHARED_REQUEST_FLAG, WAV_REQUEST_FLAG]), '') IN ('Y', 'y') AS asked,
        coalesce(unnest([SHARED_MATCH_FLAG, WAV_MATCH_FLAG]), '') IN ('Y', 'y') AS given
    FROM ${jobs/fhvhv_fact}
    WHERE PICKUP_DATE_KEY IS NOT NULL
)
SELECT
    pickup_month, hvfhs_license_key, service,
    count(*) AS trips,
    count(*) FILTER (asked) AS requested,
    count(*) FILTER (asked AND given) AS fulfilled,
    count(*) FILTER (given AND NOT asked) AS unrequested,
    fulfilled / nullif(requested, 0) AS fulfilled_share
FROM flags
GROUP BY pickup_month, hvfhs_license_key, service
