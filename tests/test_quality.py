"""Tests for data quality job outputs and alert conditions."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.builders import column, dimensions, trips
from tests.comparing import assert_same_rows, get_physical_plan
from tripmart.plans.datasets import DATASETS, FHVHV, GREEN
from tripmart.plans.facts import build_fact
from tripmart.quality.deliveries import deduplicate_trips
from tripmart.quality.drift import measure_drift
from tripmart.quality.durations import compare_durations
from tripmart.quality.fares import GREEN_CHARGES, find_fare_outliers, find_wrong_totals
from tripmart.quality.match_rates import find_outages
from tripmart.quality.plausibility import trip_plausibility
from tripmart.quality.profile import profile_columns
from tripmart.quality.reconciliation import ReconciliationError, reconcile
from tripmart.quality.rejects import fhvhv_rejects, green_rejects
from tripmart.quality.republications import diff_deliveries, sum_restatements
from tripmart.sources.inputs import Inputs


@pytest.mark.parametrize(
    ("job", "dataset"), [(green_rejects, GREEN), (fhvhv_rejects, FHVHV)]
)
def test_quarantines_rejected_trips(spark, awkward_dir, tmp_path, job, dataset):
    counts_df = job(spark, awkward_dir, str(tmp_path)).filter("outcome != 'accepted'")
    quarantined_df = spark.read.parquet(
        str(tmp_path / "quarantine" / f"{dataset.name}_rejects")
    )
    assert quarantined_df.columns == [*dataset.raw_columns, "reason"]
    assert_same_rows(
        quarantined_df.groupBy("source_month", "reason").count(),
        counts_df["source_month", "outcome", "trips"],
    )


def test_quarantines_implausible_trips_with_all_failed_checks(
    spark, awkward_dir, tmp_path
):
    counts_df = trip_plausibility(spark, awkward_dir, str(tmp_path)).filter(
        "failed > 0"
    )
    for dataset in DATASETS:
        quarantined_df = spark.read.parquet(
            str(tmp_path / "quarantine" / f"{dataset.name}_implausible")
        )
        assert quarantined_df.columns == [*dataset.raw_columns, "failed_checks"]
        failures_df = quarantined_df.selectExpr(
            "source_month", "explode_outer(failed_checks) AS name"
        )
        assert_same_rows(
            failures_df.groupBy("source_month", "name").count(),
            counts_df.filter(counts_df.dataset == dataset.name)[
                "source_month", "check_name", "failed"
            ],
        )


@pytest.mark.parametrize("damage", ["lost", "doubled", "other month"])
def test_reconciliation_fails_on_missing_or_extra_fact_rows(spark, damage):
    other_month_trip = {"pickup_datetime": datetime(2020, 1, 1)}
    loaded_trips = {
        "lost": [],
        "doubled": [{}, {}],
        "other month": [{}, other_month_trip],
    }[damage]
    fact_df = build_fact(trips(spark, FHVHV, *loaded_trips), FHVHV, dimensions(spark))
    with pytest.raises(ReconciliationError):
        reconcile(trips(spark, FHVHV, {}), fact_df, FHVHV, dimensions(spark))


def test_totals_are_compared_in_whole_cents(spark):
    null_charges = dict.fromkeys(GREEN_CHARGES)
    amounts = [
        (0.1 + 0.2, 0.3),
        (10.004, 10.0),
        (10.0, 10.004),
        (10.006, 10.0),
        (10.0, 10.02),
    ]
    raw_df = trips(
        spark,
        GREEN,
        *(
            {**null_charges, "extra": extra, "total_amount": total}
            for extra, total in amounts
        ),
    )
    assert column(find_wrong_totals(raw_df), "difference") == [-0.01, 0.02]


def test_fare_exactly_at_threshold_is_not_an_outlier(spark):
    fares = [4.99, 5.0, 10.0, 11.0, 20.0, 20.01]
    outliers_df = find_fare_outliers(
        trips(spark, FHVHV, *({FHVHV.fare: fare} for fare in fares))
    )
    expected = [(4.99, 10.0, "low"), (20.01, 10.0, "high")]
    assert_same_rows(outliers_df[FHVHV.fare, "median_fare", "direction"], expected)


def test_deduplicates_trips_across_many_deliveries(spark):
    deliveries = [
        {"ingest_date": date(2023, 5, 1) + timedelta(days=offset)}
        for offset in range(200)
    ]
    amended = [{**delivery, "tips": 9.0} for delivery in deliveries[63::64]]
    deduplicated_df = deduplicate_trips(
        trips(spark, FHVHV, *deliveries, *deliveries[:7], *amended), FHVHV
    )
    expected = [(1.0, date(2023, 5, 1), 207, 200), (9.0, date(2023, 7, 3), 3, 3)]
    assert_same_rows(
        deduplicated_df["tips", "ingest_date", "copies", "deliveries"], expected
    )


def test_delivery_diff_scans_only_republished_months(spark, small_dir, set_conf):
    set_conf("spark.sql.maxMetadataStringLength", "2000")
    plan = get_physical_plan(
        diff_deliveries(Inputs(spark, small_dir).trips(FHVHV), FHVHV)
    )
    assert "In(ingest_date, [2023-04-04,2023-05-16])" in plan


def test_restatements_include_only_trips_in_both_deliveries(spark):
    redelivered = {"ingest_date": date(2023, 6, 1)}
    first_delivery = [{"pulocationid": location} for location in (1, 2, 3)]
    second_delivery = [
        {**redelivered, "tips": 3.5},
        {**redelivered, "pulocationid": 2},
        {**redelivered, "pulocationid": 4},
    ]
    restatements_df = sum_restatements(
        trips(spark, FHVHV, *first_delivery, *second_delivery), FHVHV
    )
    changed_df = restatements_df.filter("trips_changed > 0").drop("source_month")
    assert_same_rows(changed_df, [(date(2023, 6, 1), "tips", 2, 1, 2.5)])


def test_unchanged_redelivered_rows_are_not_restatements(spark):
    redelivered = {"ingest_date": date(2023, 6, 1)}
    first_delivery = [{}, {"pulocationid": 2}, {"pulocationid": 2}, {"pulocationid": 3}]
    amended = [{**redelivered, "pulocationid": 2, "tips": tips} for tips in (1.0, 1.25)]
    reversed_tolls = [
        {**redelivered, "pulocationid": 3, "tolls": tolls}
        for tolls in (1.0, -1.0, -1.0)
    ]
    raw_df = trips(
        spark,
        FHVHV,
        *first_delivery,
        redelivered,
        redelivered,
        *amended,
        *reversed_tolls,
    )
    changed_df = sum_restatements(raw_df, FHVHV).filter("trips_changed > 0")
    expected = [("tips", 1, 0.25), ("tolls", 1, -1.0)]
    assert_same_rows(changed_df["column_name", "trips_changed", "net_change"], expected)


def test_groups_consecutive_days_with_abnormal_match_rates_into_outages(spark):
    days = [datetime(2023, 3, day) for day in range(1, 11)]
    # This provider never reports an on-scene time, so those nulls do not count as an outage.
    overrides = [
        {"pickup_datetime": day, "on_scene_datetime": None, "dolocationid": location}
        for day, location in zip(days, [1, 9, 9, 1, 1, 9, 1, 1, 1, 1])
    ]
    dims = dimensions(spark, days=[day.date() for day in days])
    outages_df = find_outages(trips(spark, FHVHV, *overrides * 5), FHVHV, dims)
    expected = [
        (2, "dropoff_zone", "pickup", date(2023, 3, 2), date(2023, 3, 3), 10, 10, 0.0),
        (2, "dropoff_zone", "pickup", date(2023, 3, 6), date(2023, 3, 6), 5, 5, 0.0),
    ]
    assert_same_rows(outages_df, expected)


def test_detects_outage_affecting_most_trips(spark):
    days = [datetime(2023, 3, day) for day in range(1, 21)]
    unmatched_trips = [{"pickup_datetime": day, "dolocationid": 9} for day in days[10:]]
    raw_df = trips(
        spark,
        FHVHV,
        *({"pickup_datetime": day} for day in days[:10]),
        *unmatched_trips * 9,
    )
    outages_df = find_outages(
        raw_df, FHVHV, dimensions(spark, days=[day.date() for day in days])
    )
    assert_same_rows(
        outages_df["first_day", "last_day"], [(date(2023, 3, 11), date(2023, 3, 20))]
    )


def test_reports_invalid_pickup_times_and_providers_by_ingest_date(spark):
    june, july = ({"ingest_date": date(2023, month, 1)} for month in (6, 7))
    invalid_trips = [{**june, "pickup_datetime": None}] * 6 + [
        {**july, "hvfhs_license_num": "?"}
    ] * 5
    raw_df = trips(spark, FHVHV, *[{}, june, july] * 20, *invalid_trips)
    expected = [
        (2, "pickup_date", "landing", date(2023, 6, 1), date(2023, 6, 1), 26, 6, 0.0),
        (None, "license", "landing", date(2023, 7, 1), date(2023, 7, 1), 25, 5, 0.0),
    ]
    assert_same_rows(find_outages(raw_df, FHVHV, dimensions(spark)), expected)


def test_detects_drift_for_month_reported_in_kilometres(spark, medium_dir):
    factor = F.when(F.col("source_month") == date(2023, 4, 1), 1.609).otherwise(1)
    raw_df = Inputs(spark, medium_dir).trips(FHVHV)
    drift_df = measure_drift(
        raw_df.withColumn("trip_miles", raw_df.trip_miles * factor), FHVHV
    )
    shifted_df = drift_df.filter("has_shifted")
    assert_same_rows(
        shifted_df["source_month", "measure"], [(date(2023, 4, 1), "miles")]
    )


@pytest.mark.parametrize(
    ("pickup", "minutes_on_clock", "verdict"),
    [
        (datetime(2023, 3, 12, 1, 55), 11, "agrees"),
        (datetime(2023, 3, 12, 1, 55), 70, "clock_change"),
        (datetime(2023, 3, 12, 0, 10), 70, "disagrees"),
        (datetime(2023, 3, 12, 3, 10), 70, "disagrees"),
        (datetime(2023, 3, 12, 15), 70, "disagrees"),
        (datetime(2023, 3, 13, 1, 55), 70, "disagrees"),
        (datetime(2023, 11, 5, 1, 55), -50, "clock_change"),
        (datetime(2023, 11, 5, 1, 55), 70, "disagrees"),
        (datetime(2023, 11, 5, 15), -50, "disagrees"),
    ],
)
def test_duration_mismatch_is_attributed_to_dst_only_at_transition(
    spark, pickup, minutes_on_clock, verdict
):
    dropoff = pickup + timedelta(minutes=minutes_on_clock)
    trip = {"pickup_datetime": pickup, "dropoff_datetime": dropoff, "trip_time": 600}
    assert column(compare_durations(trips(spark, FHVHV, trip)), "verdict") == [verdict]


def test_minimum_integer_values_do_not_overflow(spark):
    fee = -(2**31)
    raw_df = trips(
        spark, GREEN, {}, {"ehail_fee": fee, "ingest_date": date(2023, 6, 1)}
    )
    assert column(find_wrong_totals(raw_df), "charges") == [fee + 7, 8]
    assert column(sum_restatements(raw_df, GREEN), "net_change")[0] == fee - 1
    profile_df = profile_columns(trips(spark, FHVHV, {"trip_time": -(2**63)}))
    assert column(profile_df.filter("column_name = 'trip_time'"), "min_number") == [
        -(2.0**63)
    ]
