"""Gap detection and peak concurrency without sorting all of a key's events in one task.

Keys can be heavily skewed, as one operator may account for most trips. Each function therefore
splits a key's timeline into time slices, processes them in parallel, and combines the results
using one summary row per slice.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tripmart.functions.times import (
    MICROS_PER_DAY,
    MICROS_PER_SECOND,
    from_micros,
    to_micros,
)
from tripmart.operators.broadcast import broadcast_if_small
from tripmart.scratch import materialize

_SLOTS_PER_SLICE = 4096
_PEAK_SLICE_MICROS = 60 * MICROS_PER_SECOND


def _floor_to_interval(micros_col: str, width: int) -> Column:
    """Floor epoch microseconds to a multiple of ``width``, including for times before 1970."""
    return F.expr(f"{micros_col} - pmod({micros_col}, {width}L)")


def find_gaps(
    events: DataFrame, key_col: str, time_col: str, min_gap_seconds: float
) -> DataFrame:
    """Find gaps longer than ``min_gap_seconds`` between consecutive events for each key.

    Such a gap cannot fit in a slot of that length, so only each slot's first and last event times
    are shuffled. The result has ``key_col``, ``gap_start``, ``gap_end`` and ``gap_seconds``.
    """
    min_gap_micros = round(min_gap_seconds * MICROS_PER_SECOND)
    slot_width = max(min_gap_micros, 1)
    slots = (
        events.select(key_col, to_micros(time_col).alias("instant"))
        .groupBy(key_col, _floor_to_interval("instant", slot_width).alias("slot"))
        .agg(F.min("instant").alias("earliest"), F.max("instant").alias("latest"))
        .withColumn("slice", _floor_to_interval("slot", slot_width * _SLOTS_PER_SLICE))
    )
    slices = slots.groupBy(key_col, "slice").agg(
        F.min("earliest").alias("earliest"), F.max("latest").alias("latest")
    )

    def find_span_gaps(spans: DataFrame, *partition_cols: str) -> DataFrame:
        previous_end = F.lag("latest").over(
            Window.partitionBy(*partition_cols).orderBy("earliest")
        )
        lagged = spans.select(key_col, previous_end.alias("previous"), "earliest")
        return lagged.filter(f"earliest - previous > {min_gap_micros}L")

    gaps = find_span_gaps(slots, key_col, "slice").unionByName(
        find_span_gaps(slices, key_col)
    )
    return gaps.select(
        key_col,
        from_micros("previous").alias("gap_start"),
        from_micros("earliest").alias("gap_end"),
        (F.expr("earliest - previous") / MICROS_PER_SECOND).alias("gap_seconds"),
    )


def compute_daily_peak_concurrency(
    intervals: DataFrame, key_col: str, start_col: str, end_col: str
) -> DataFrame:
    """Return the ``peak`` concurrency and its first occurrence, ``peak_at``, per key and ``day``.

    Intervals are half-open, [start, end), and only count if their duration is positive and at most
    one day. A first scan aggregates by minute to prune most minutes, so only the events in the
    remaining ones are sorted.
    """
    events = _to_boundary_events(intervals, key_col, start_col, end_col)
    events = events.withColumn(
        "slice", _floor_to_interval("instant", _PEAK_SLICE_MICROS)
    )
    candidates = materialize(_find_peak_candidate_slices(events, key_col))

    deltas = (
        events.join(broadcast_if_small(candidates), [key_col, "slice"])
        .groupBy(key_col, "slice", "level_before", "instant")
        .agg(F.sum("step").alias("step"))
    )
    slice_window = Window.partitionBy("slice", key_col).orderBy("instant")
    daily_peaks = (
        deltas.withColumn(
            "level", F.col("level_before") + _running_sum("step", slice_window)
        )
        .groupBy(_floor_to_interval("slice", MICROS_PER_DAY).alias("day"), key_col)
        .agg(F.expr("max(struct(level, -instant AS earliness)) AS best"))
    )
    return daily_peaks.select(
        key_col,
        from_micros("day").cast("date").alias("day"),
        F.col("best.level").alias("peak"),
        from_micros("-best.earliness").alias("peak_at"),
    )


def _to_boundary_events(
    intervals: DataFrame, key_col: str, start_col: str, end_col: str
) -> DataFrame:
    """Emit a ``step`` of 1 at the ``instant`` each interval starts and -1 when it ends.

    An interval that spans midnight gets another start event there, so each day starts from zero.
    """
    spans = intervals.select(
        key_col, to_micros(start_col).alias("opens"), to_micros(end_col).alias("closes")
    )
    spans = spans.filter(f"closes - opens BETWEEN 1 AND {MICROS_PER_DAY}")
    spans = spans.withColumn(
        "midnight", _floor_to_interval("opens", MICROS_PER_DAY) + MICROS_PER_DAY
    )
    events_expr = """stack(
        3,
        opens, 1,
        midnight, IF(closes > midnight, 1, 0),
        closes, IF(closes = midnight, 0, -1)
    ) AS (instant, step)"""
    return spans.selectExpr(key_col, events_expr).filter("step != 0")


def _find_peak_candidate_slices(events: DataFrame, key_col: str) -> DataFrame:
    """Return the slices that could contain the daily peak, each with its ``level_before``.

    The day's highest end-of-slice concurrency is a lower bound on the peak. A slice is pruned if
    it stays below that bound even when all its start events precede its end events.
    """
    slices = events.groupBy(key_col, "slice").agg(
        F.expr("sum(step) AS step"), F.expr("count_if(step > 0) AS openings")
    )
    day_window = Window.partitionBy("day", key_col)
    return (
        slices.withColumn("day", _floor_to_interval("slice", MICROS_PER_DAY))
        .withColumn("level", _running_sum("step", day_window.orderBy("slice")))
        .withColumn("highest_level", F.max("level").over(day_window))
        .filter("openings > 0 AND level - step + openings >= highest_level")
        .selectExpr(key_col, "slice", "level - step AS level_before")
    )


def _running_sum(value_col: str, window: WindowSpec) -> Column:
    return F.sum(value_col).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
