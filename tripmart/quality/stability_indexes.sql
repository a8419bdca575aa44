WITH measured AS (
    SELECT
        dataset,
        source_month,
        unnest(['miles', 'seconds', 'fare', 'tip']) AS measure,
        unnest([miles, (epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / 1e6, fare, tip])
            AS value
    FROM ${jobs/raw_trips}
),
months AS (
    SELECT
        dataset, source_month, measure,
        count(*) AS trips,
        histogram(
            IF(isfinite(value), sign(value) * greatest(ceil(ln(1 + abs(value)) * 4), 1), 9999)::INT
        ) AS bins
    FROM measured
    GROUP BY ALL
),
pairs AS (
    SELECT
        later.*,
        earlier.trips AS trips_before,
        earlier.bins AS bins_before,
        unnest(list_distinct(map_keys(later.bins) || map_keys(earlier.bins))) AS bin
    FROM months AS later
    JOIN months AS earlier USING (dataset, measure)
    WHERE later.source_month = earlier.source_month + INTERVAL 1 MONTH
),
shares AS (
    SELECT
        *,
        greatest(bins[bin] / trips, 1e-4) AS share,
        greatest(bins_before[bin] / trips_before, 1e-4) AS share_before
    FROM pairs
)
SELECT
    dataset, source_month, measure, trips, trips_before,
    sum((share - share_before) * ln(share / share_before)) AS stability_index,
    stability_index >= 0.1 AS has_shifted
FROM shares
GROUP BY dataset, source_month, measure, trips, trips_before
