"""Test the skew-resistant operators against brute-force reference implementations."""

import math
import random
from collections import defaultdict
from datetime import datetime, time, timedelta
from itertools import pairwise

import pytest

from tests.comparing import assert_same_rows
from tripmart.operators.numbering import add_row_numbers
from tripmart.operators.quantiles import exact_quantiles
from tripmart.operators.timelines import compute_daily_peak_concurrency, find_gaps
from tripmart.schemas import create_literal_df


@pytest.mark.parametrize("max_task_values", [3, 1_000_000])
def test_quantiles_are_exact_for_skewed_distributions(spark, max_task_values):
    rng = random.Random(1)
    groups = {
        "crowded": [70 + rng.random() * 1e-9 for _ in range(3000)] + [70.5],
        "wide": [
            rng.uniform(-1, 1) * 10.0 ** rng.randint(-300, 308) for _ in range(500)
        ],
        "equal": [2.5] * 200,
        "pair": [1.0, 2.0],
        None: [0.0, 5e-324, 1e-323, 1.5e-323, 2e-323, 1.7e308],
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    df = create_literal_df(spark, rows, {"key": "string", "amount": "double"})
    percentiles = [1, 50, 99, 100]
    expected = [
        (
            key,
            len(group),
            *(sorted(group)[math.ceil(len(group) * p / 100) - 1] for p in percentiles),
        )
        for key, group in groups.items()
    ]
    quantiles_df = exact_quantiles(df, ["key"], "amount", percentiles, max_task_values)
    assert set(map(tuple, quantiles_df.collect())) == set(expected)


def test_row_numbers_are_consecutive_across_range_partitions(spark, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    unsorted_df = spark.range(5000).selectExpr("id * 7919 % 5000 AS value")
    numbered_df = add_row_numbers(unsorted_df, ["value"], "number")
    assert_same_rows(numbered_df, [(value, value + 1) for value in range(5000)])


@pytest.mark.parametrize("min_gap", [0, 0.5, 60, 86400])
def test_finds_gaps_within_and_across_time_buckets(spark, min_gap):
    rng = random.Random(2)
    timestamps_by_key = defaultdict(lambda: [datetime(1969, 12, 1)])
    for key in rng.choices("aab", k=600):
        step = rng.choice([0, 0.5, 0.500001, 59, 60, 61, 86400, 300000])
        timestamps_by_key[key].append(
            timestamps_by_key[key][-1] + timedelta(seconds=step)
        )
    rows = [
        (key, ts) for key, timestamps in timestamps_by_key.items() for ts in timestamps
    ]
    expected = [
        (key, start, end, (end - start).total_seconds())
        for key, timestamps in timestamps_by_key.items()
        for start, end in pairwise(timestamps)
        if (end - start).total_seconds() > min_gap
    ]
    events_df = create_literal_df(
        spark, rows, {"key": "string", "moment": "timestamp_ntz"}
    )
    assert_same_rows(find_gaps(events_df, "key", "moment", min_gap), expected)


def test_daily_peak_concurrency_matches_brute_force(spark):
    rng = random.Random(3)
    intervals = []
    for _ in range(200):
        start = datetime(1969, 12, 20) + timedelta(minutes=rng.randrange(0, 40000, 120))
        intervals.append(
            (start, start + timedelta(minutes=rng.choice([0, 3, 120, 1440, 1441])))
        )
    valid_intervals = [
        (start, end)
        for start, end in intervals
        if start < end <= start + timedelta(days=1)
    ]

    peaks = {}
    midnights = {datetime.combine(end, time()) for _, end in valid_intervals}
    for ts in sorted(midnights | {start for start, _ in valid_intervals}):
        concurrency = sum(start <= ts < end for start, end in valid_intervals)
        if concurrency > peaks.get(ts.date(), (0,))[0]:
            peaks[ts.date()] = (concurrency, ts)

    schema = {"key": "int", "begins": "timestamp_ntz", "ends": "timestamp_ntz"}
    intervals_df = create_literal_df(
        spark, [(1, *interval) for interval in [*intervals, (None, None)]], schema
    )
    expected = [(1, day, *peak) for day, peak in peaks.items()]
    assert_same_rows(
        compute_daily_peak_concurrency(intervals_df, "key", "begins", "ends"), expected
    )
