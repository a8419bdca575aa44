"""Tests that streaming results match batch results regardless of arrival order or restarts."""

import os
import random
import time
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.builders import column, trips
from tests.comparing import assert_matches_sql, get_physical_plan
from tripmart.job_index import JOBS
from tripmart.plans.datasets import FHVHV, GREEN
from tripmart.sql_files import load_sql
from tripmart.streaming.appends import DeduplicatingTripSink
from tripmart.streaming.arrivals import stream_trips
from tripmart.streaming.totals import HourlyDemand

STREAMS = {
    "stream_green_fact": (GREEN, "jobs/green_fact"),
    "stream_distinct_trips": (GREEN, "streaming/distinct_trips"),
    "stream_latest_delivery": (GREEN, "streaming/latest_daily_totals"),
    "stream_zone_hourly_demand": (FHVHV, "streaming/hourly_demand"),
    "stream_reject_monitor": (FHVHV, "streaming/reject_status"),
}


def delete_last_commit(out_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash just after a batch is written."""
    (commits_dir,) = out_dir.glob("*/_checkpoint/commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for path in commits_dir.iterdir():
        if path.name.strip(".").split(".")[0] == str(last_batch_id):
            path.unlink()


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_batch_with_late_files_and_restarts(
    spark, awkward_dir, tmp_path, name
):
    dataset, sql_name = STREAMS[name]
    data_dir = tmp_path / "data"
    out_dir = tmp_path / "out"
    source_dir = data_dir / f"{dataset.raw_table}.parquet"
    source_dir.mkdir(parents=True)
    for table_name in ("taxi_zone_dim.parquet", "date_dim.parquet"):
        (data_dir / table_name).symlink_to(Path(awkward_dir, table_name))

    # The latest ingest dates arrive first, and file boundaries split rows of the same date.
    table = pq.read_table(Path(awkward_dir, source_dir.name))
    table = table.take(random.Random(5).sample(range(len(table)), len(table)))
    table = table.sort_by([("ingest_date", "descending")])
    rows_per_file = len(table) // 3 + 1
    for i in range(3):
        pq.write_table(
            table.slice(i * rows_per_file, rows_per_file), source_dir / f"{i}.parquet"
        )
        # Simulate a backfill: each file's modification time is a year before the previous file's.
        mtime = time.time() - i * 365 * 86_400
        os.utime(source_dir / f"{i}.parquet", (mtime, mtime))
        result_df = JOBS[name](spark, str(data_dir), str(out_dir))
        if i == 1:
            delete_last_commit(out_dir)
            JOBS[name](spark, str(data_dir), str(out_dir))
    assert_matches_sql(result_df, awkward_dir, load_sql(sql_name))


def test_late_trip_is_deduplicated_only_against_same_day_candidates(spark, tmp_path):
    march_trips = [
        {GREEN.pickup_time: datetime(2023, 3, day), "extra": extra}
        for day in (1, 2, 3)
        for extra in (0.0, 1.0, float("nan"))
    ]
    sink = DeduplicatingTripSink(spark, GREEN, str(tmp_path))
    sink.add_batch(trips(spark, GREEN, *march_trips), 0)
    candidates_df = sink.lookalikes(trips(spark, GREEN, march_trips[4]), 1)
    assert candidates_df.count() == 1
    assert all("2023-03-02" in path for path in candidates_df.inputFiles())
    assert "hashpartitioning" not in get_physical_plan(candidates_df)

    sink.add_batch(
        trips(spark, GREEN, {**march_trips[0], "extra": -0.0}, march_trips[2], {}), 1
    )
    sink.add_batch(trips(spark, GREEN, {GREEN.pickup_time: None}), 2)
    assert sink.read().count() == len(march_trips) + 2


def test_running_stream_updates_table_after_each_file(spark, tmp_path):
    source_dir = tmp_path / "arrivals"
    source_dir.mkdir()
    sink = HourlyDemand(spark, FHVHV, str(tmp_path / "demand"))
    query = sink.start(
        stream_trips(spark, FHVHV, str(source_dir)), interval="100 milliseconds"
    )
    try:
        for expected in (1, 2):
            trips(spark, FHVHV, {}).write.parquet(str(source_dir), mode="append")
            query.processAllAvailable()
            assert column(
                HourlyDemand(spark, FHVHV, sink.table.root).read(), "trips"
            ) == [expected]
    finally:
        query.stop()
