"""Tests that wall-clock timestamp arithmetic matches Python's across session time zones."""

from datetime import datetime, timedelta

import pytest

from tests.comparing import assert_same_rows
from tripmart.functions import times
from tripmart.schemas import create_literal_df

EPOCH = datetime(1970, 1, 1)
# Covers midnight and epoch boundaries, DST gaps and overlaps, and the day Samoa skipped.
TIMESTAMPS = [
    datetime(1, 1, 1),
    datetime(1500, 2, 28, 23, 59, 59),
    datetime(1969, 12, 31),
    datetime(1969, 12, 31, 23, 59, 59, 999999),
    EPOCH,
    datetime(2011, 12, 30, 12),
    datetime(2023, 3, 12, 2, 30, 0, 1),
    datetime(2023, 11, 5, 1, 30),
    datetime(2024, 2, 29, 23, 59, 59, 999999),
    datetime(9999, 12, 31, 23),
]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Pacific/Apia"])
@pytest.mark.parametrize("compiled", [True, False])
def test_timestamp_functions_ignore_session_time_zone(spark, set_conf, zone, compiled):
    set_conf("spark.sql.session.timeZone", zone)
    columns = dict.fromkeys(["moment", "epoch"], "timestamp_ntz")
    df = create_literal_df(
        spark, [(timestamp, EPOCH) for timestamp in [*TIMESTAMPS, None]], columns
    )
    # Spark interprets expressions on literal rows, so shuffle to force code generation.
    df = df.repartition(2) if compiled else df
    result_df = df.withColumn("micros", times.to_micros("moment")).select(
        "micros",
        times.from_micros("micros"),
        times.to_epoch_day("moment"),
        times.day_of("moment"),
        times.month_of("moment"),
        times.hour_of("moment"),
        times.iso_weekday("moment"),
        times.seconds_between("epoch", "moment"),
    )
    expected = [
        (
            (timestamp - EPOCH) // timedelta(microseconds=1),
            timestamp,
            (timestamp - EPOCH).days,
            timestamp.date(),
            timestamp.date().replace(day=1),
            timestamp.hour,
            timestamp.isoweekday(),
            (timestamp - EPOCH).total_seconds(),
        )
        for timestamp in TIMESTAMPS
    ]
    assert_same_rows(result_df, [*expected, (None,) * 8])
