"""Tests that approximate aggregates stay within their stated error bounds."""

from bisect import bisect_left, bisect_right

from tests.comparing import run_sql
from tripmart.plans.datasets import FHVHV
from tripmart.reports.estimates import (
    FARE_PERCENTS,
    QUANTILE_ACCURACY,
    approx_distinct_routes,
    approx_fare_quantiles,
    estimate_fare_quantiles,
    estimate_route_counts,
    sketch_routes,
)
from tripmart.sql_files import load_sql


def assert_percentiles_within_tolerance(row, fares):
    assert row.trips == len(fares)
    assert row.p50_fare <= row.p90_fare <= row.p99_fare
    tolerance = len(fares) / QUANTILE_ACCURACY + 1
    for percentile in FARE_PERCENTS:
        estimate = row[f"p{percentile}_fare"]
        min_rank = bisect_left(fares, estimate) + 1
        max_rank = bisect_right(fares, estimate)
        assert (
            min_rank <= max_rank
            and min_rank - tolerance
            <= len(fares) * percentile / 100
            <= max_rank + tolerance
        )


def test_monthly_and_overall_route_counts_are_within_tolerance(spark, data_dir):
    _, exact_rows = run_sql(
        data_dir,
        """SELECT
            dispatching_base_num, source_month, count(*),
            count(DISTINCT (pulocationid, dolocationid))
        FROM fhvhv_trips
        WHERE COLUMNS('dispatching_base_num|locationid') IS NOT NULL
        GROUP BY dispatching_base_num, ROLLUP (source_month)""",
    )
    estimates = {
        row[:2]: row for row in approx_distinct_routes(spark, data_dir).collect()
    }
    assert len(estimates) == len(exact_rows)
    for base, month, trip_count, route_count in exact_rows:
        assert estimates[base, month].trips == trip_count
        assert abs(estimates[base, month].routes - route_count) <= 0.03 * route_count


def test_sketches_stay_small_and_count_shared_routes_once(spark):
    trips_df = spark.range(600_000).selectExpr(
        "'B1' AS dispatching_base_num",
        "make_date(2023, int(id DIV 200000) + 1, 1) AS source_month",
        "id % 500 AS pulocationid",
        "id DIV 500 % 500 AS dolocationid",
    )
    sketches_df = sketch_routes(trips_df)
    assert all(len(row.sketch) < 17_000 for row in sketches_df.collect())
    total_row = (
        estimate_route_counts(sketches_df).filter("source_month IS NULL").first()
    )
    assert total_row.trips == 600_000 and abs(total_row.routes - 250_000) < 7_500


def test_fare_quantiles_per_location_are_within_tolerance(spark, data_dir):
    _, exact_rows = run_sql(
        data_dir,
        f"""SELECT dataset, pulocationid, list_sort(list(fare))
        FROM ({load_sql("jobs/raw_trips")})
        WHERE pulocationid IS NOT NULL AND isfinite(fare)
        GROUP BY ALL""",
    )
    estimates = {
        row[:2]: row for row in approx_fare_quantiles(spark, data_dir).collect()
    }
    assert len(estimates) == len(exact_rows)
    for dataset, location, fares in exact_rows:
        assert_percentiles_within_tolerance(estimates[dataset, location], fares)


def test_fare_quantiles_across_many_partitions_are_within_tolerance(spark):
    trips_df = spark.range(0, 300_000, numPartitions=37).selectExpr(
        "1L AS pulocationid", f"double(id * 7919 % 300000) AS {FHVHV.fare}"
    )
    assert_percentiles_within_tolerance(
        estimate_fare_quantiles(trips_df, FHVHV).first(), range(300_000)
    )
