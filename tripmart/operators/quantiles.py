"""Exact quantiles per group, for groups of any size.

Sorting a group, or using Spark's exact ``percentile``, needs all its values in one task. Instead,
a first scan builds a histogram to locate the bin containing each target rank, and a second scan
aggregates only the values in those bins. Both use map-side aggregation before the shuffle. A bin
that is still too large for one task is split first, at the cost of another scan.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.operators.broadcast import broadcast_if_small
from tripmart.scratch import materialize

MAX_TASK_VALUES = 2_000_000

# The initial bins are log-scaled, each with a width of about one eighth of its value.
_BINS_PER_LOG_UNIT = 8
_BINS_PER_SPLIT = 1024


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percents: Sequence[int],
    max_task_values: int = MAX_TASK_VALUES,
) -> DataFrame:
    """Group by ``keys`` and return the ``group_size`` n and a column ``pP`` for each percent P.

    ``pP`` is the value at ascending rank ceil(n * P / 100) (nearest rank, no interpolation).
    ``value_col`` must contain finite numbers. Null keys are grouped like any other value.
    """
    values = df.select(*keys, F.col(value_col).alias("value"))
    log_bin = F.expr(
        f"floor(sign(value) * log1p(abs(double(value))) * {_BINS_PER_LOG_UNIT})"
    )
    bins = _build_histogram(values, keys, log_bin).select(
        "*",
        F.sum("bin_size").over(Window.partitionBy(*keys)).alias("group_size"),
    )
    target_bins = _select_bins_by_rank(
        bins.withColumn("percent", F.explode(F.lit(list(percents)))).withColumn(
            "place", F.expr("(group_size * percent + 99) DIV 100")
        )
    )

    target_bins = materialize(target_bins)
    sub_bin = F.expr(f"floor(try_divide(value - low, high - low) * {_BINS_PER_SPLIT})")
    while not target_bins.filter(
        f"bin_size > {max_task_values} AND low < high"
    ).isEmpty():
        target_bins = materialize(_refine_bins(values, target_bins, keys, sub_bin))

    exact_bins = _refine_bins(values, target_bins, keys, F.col("value"))
    return exact_bins.groupBy(*keys, "group_size").agg(
        *(F.expr(f"max(low) FILTER (WHERE percent = {p}) AS p{p}") for p in percents)
    )


def _build_histogram(
    values: DataFrame, keys: Sequence[str], bin_expr: Column, carry: Sequence[str] = ()
) -> DataFrame:
    """Compute the count, minimum, maximum and cumulative count for each group and bin."""
    bins = values.groupBy(*keys, *carry, bin_expr.alias("bin")).agg(
        F.count("*").alias("bin_size"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    running_window = (
        Window.partitionBy(*keys)
        .orderBy("bin")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return bins.withColumn("reached", F.sum("bin_size").over(running_window))


def _select_bins_by_rank(bins: DataFrame) -> DataFrame:
    """Keep the bins containing the target rank ``place``, and make the rank relative to its bin."""
    ranked_bins = bins.withColumn("place", F.expr("place - (reached - bin_size)"))
    return ranked_bins.filter("place BETWEEN 1 AND bin_size").drop("bin", "reached")


def _refine_bins(
    values: DataFrame, target_bins: DataFrame, keys: Sequence[str], bin_expr: Column
) -> DataFrame:
    """Split each target bin and keep the sub-bin containing the target rank."""
    targets = target_bins.withColumnsRenamed({key: f"wanted_{key}" for key in keys})
    same_group = reduce(
        operator.and_, (F.expr(f"{key} <=> wanted_{key}") for key in keys)
    )
    bin_values = values.join(
        broadcast_if_small(targets),
        same_group & F.expr("value >= low AND value <= high"),
    )
    bins = _build_histogram(
        bin_values, [*keys, "percent"], bin_expr, carry=["group_size", "place"]
    )
    return _select_bins_by_rank(bins)
