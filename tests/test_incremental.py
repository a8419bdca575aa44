"""Tests for incremental loads, upserts and quarantine replay."""

from datetime import date, datetime

import pytest

from tests.builders import column, dimensions, trips
from tests.comparing import assert_matches_sql, assert_same_rows
from tripmart.jobs.current_trips import KEY_COLUMNS, CurrentTrips, trip_upsert
from tripmart.jobs.monthly_load import MonthlyFact
from tripmart.jobs.replay import ReplayableFact
from tripmart.plans.datasets import FHVHV, GREEN
from tripmart.plans.facts import build_fact
from tripmart.sinks.journal import CommitLog
from tripmart.sources.inputs import Inputs
from tripmart.sql_files import load_sql


def make_delivery(month, ingest_month, **overrides):
    return dict(
        overrides,
        source_month=date(2023, month, 1),
        ingest_date=date(2023, ingest_month, 9),
    )


def lose_storage(*args, **kwargs):
    raise OSError("storage lost")


class TestMonthlyFact:
    @pytest.fixture
    def apply(self, spark, tmp_path):
        def apply_after_restart(*overrides):
            fact = MonthlyFact(spark, str(tmp_path), FHVHV)
            fact.apply(trips(spark, FHVHV, *overrides), dimensions(spark))
            return fact.table

        return apply_after_restart

    def test_republished_month_overwrites_only_its_partition(self, apply):
        before = apply(make_delivery(1, 3, tips=1.0), make_delivery(2, 4, tips=2.0))
        after = apply(make_delivery(2, 5, tips=3.0))
        assert column(after.read(), "TIPS") == [1.0, 3.0]
        assert after.folders["2023-01-01"] == before.folders["2023-01-01"]

    def test_skips_duplicate_and_stale_deliveries(self, apply):
        version = apply(make_delivery(2, 5, tips=3.0)).version
        table = apply(make_delivery(2, 5, tips=8.0), make_delivery(2, 4, tips=9.0))
        assert (table.version, column(table.read(), "TIPS")) == (version, [3.0])

    def test_fully_rejected_delivery_clears_month_and_blocks_stale_reload(self, apply):
        apply(make_delivery(2, 4))
        apply(make_delivery(2, 5, pulocationid=None))
        assert apply(make_delivery(2, 4)).read().count() == 0

    def test_failed_overwrite_preserves_month_and_can_be_retried(
        self, apply, monkeypatch
    ):
        apply(make_delivery(2, 4, tips=2.0))
        with monkeypatch.context() as patch, pytest.raises(OSError):
            patch.setattr(CommitLog, "record", lose_storage)
            apply(make_delivery(2, 5, tips=3.0))
        assert column(apply().read(), "TIPS") == [2.0]
        assert column(apply(make_delivery(2, 5, tips=3.0)).read(), "TIPS") == [3.0]


class TestCurrentTrips:
    def test_merge_is_order_independent_and_idempotent(
        self, spark, awkward_dir, tmp_path
    ):
        raw_df = Inputs(spark, awkward_dir).trips(FHVHV)
        ingest_dates = column(raw_df.select("ingest_date").distinct(), "ingest_date")
        for ingest_date in [*reversed(ingest_dates), ingest_dates[1]]:
            current = CurrentTrips(spark, str(tmp_path))
            current.merge(raw_df.filter(raw_df.ingest_date == ingest_date))
        assert_matches_sql(current.read(), awkward_dir, load_sql("jobs/current_trips"))
        quarantined_df = spark.read.parquet(current.quarantine_path).select(
            *raw_df.columns
        )
        assert_same_rows(
            quarantined_df,
            raw_df.filter(" OR ".join(f"{c} IS NULL" for c in KEY_COLUMNS)),
        )

    def test_rerun_on_unchanged_input_writes_nothing(self, spark, small_dir, tmp_path):
        first_run_rows = trip_upsert(spark, small_dir, str(tmp_path)).collect()
        written_paths = set(tmp_path.rglob("*"))
        assert_same_rows(trip_upsert(spark, small_dir, str(tmp_path)), first_run_rows)
        assert set(tmp_path.rglob("*")) == written_paths

    def test_merges_only_new_and_changed_ingest_dates(self, spark, tmp_path):
        january = make_delivery(1, 3, pickup_datetime=datetime(2023, 1, 5), tips=0.0)
        current = CurrentTrips(spark, str(tmp_path))
        current.merge(trips(spark, FHVHV, january, make_delivery(3, 4, tips=1.0)))
        january_partition = min(current.table.folders.items())
        current.merge(trips(spark, FHVHV, january, make_delivery(3, 4, tips=2.0)))
        assert column(current.read(), "tips") == [0.0, 2.0]
        assert (current.table.version, min(current.table.folders.items())) == (
            3,
            january_partition,
        )

    def test_failed_merge_preserves_table_and_can_be_retried(
        self, spark, tmp_path, monkeypatch
    ):
        january = make_delivery(1, 4, pickup_datetime=datetime(2023, 1, 5), tips=0.0)
        current = CurrentTrips(spark, str(tmp_path))
        current.merge(trips(spark, FHVHV, january, make_delivery(3, 4, tips=5.0)))
        january_partition = min(current.table.folders.items())
        correction_df = trips(spark, FHVHV, make_delivery(3, 5, tips=None))
        with monkeypatch.context() as patch, pytest.raises(OSError):
            patch.setattr(CommitLog, "record", lose_storage)
            current.merge(correction_df)

        current = CurrentTrips(spark, str(tmp_path))
        assert column(current.read(), "tips") == [0.0, 5.0]
        current.merge(correction_df)
        assert column(current.read(), "tips") == [None, 0.0]
        assert min(current.table.folders.items()) == january_partition

    def test_rewrites_partitions_only_for_matched_keys_or_compaction(
        self, spark, tmp_path, monkeypatch
    ):
        monkeypatch.setattr("tripmart.jobs.current_trips.MAX_PARTS_PER_MONTH", 3)
        current = CurrentTrips(spark, str(tmp_path))
        retained_merge_ids = []
        for ingest_month, location in enumerate([1, 2, 2, 3, 4], start=4):
            current.merge(
                trips(
                    spark, FHVHV, make_delivery(3, ingest_month, pulocationid=location)
                )
            )
            retained_merge_ids.append(
                sorted(
                    int(partition.split("_")[2]) for partition in current.table.folders
                )
            )
        assert retained_merge_ids == [[0], [0, 1], [0, 2], [0, 2, 3], [4]]
        assert column(current.read(), "pulocationid") == [1, 2, 3, 4]


class TestReplay:
    @pytest.fixture
    def raw(self, spark):
        new_zone_trip = {"pulocationid": 3}
        return trips(
            spark,
            GREEN,
            {},
            new_zone_trip,
            new_zone_trip,
            {**new_zone_trip, "dolocationid": 4},
            {"vendorid": 9},
        )

    def test_replay_backfills_recovered_trips_exactly_once(self, spark, tmp_path, raw):
        extended_dims = dimensions(spark, locations=(1, 2, 3))
        fact = ReplayableFact(spark, str(tmp_path), GREEN)
        fact.build(raw, dimensions(spark))
        assert [fact.replay(extended_dims).count() for _ in range(2)] == [2, 0]
        assert_same_rows(fact.read(), build_fact(raw, GREEN, extended_dims))
        assert column(fact.quarantine.read(), "reason") == ["dropoff_zone", "vendor"]

        fact.build(raw, dimensions(spark))
        assert (fact.read().count(), fact.quarantine.read().count()) == (1, 4)

    def test_retrying_interrupted_replay_adds_no_duplicates(
        self, spark, tmp_path, raw, monkeypatch
    ):
        extended_dims = dimensions(spark, locations=(1, 2, 3))
        fact = ReplayableFact(spark, str(tmp_path), GREEN)
        fact.build(raw, dimensions(spark))
        monkeypatch.setattr(fact.quarantine, "publish", lose_storage)
        with pytest.raises(OSError):
            fact.replay(extended_dims)

        restarted_fact = ReplayableFact(spark, str(tmp_path), GREEN)
        restarted_fact.replay(extended_dims)
        assert_same_rows(restarted_fact.read(), build_fact(raw, GREEN, extended_dims))
