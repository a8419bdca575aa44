"""Checks for distribution drift, such as a change of unit that leaves the value range intact."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.functions.numbers import finite_or_null
from tripmart.functions.times import seconds_between
from tripmart.plans.datasets import Dataset
from tripmart.plans.facts import union_datasets
from tripmart.sources.inputs import Inputs

# By convention, a population stability index (PSI) at or above this value warrants investigation.
PSI_THRESHOLD = 0.1

# Bins are log-scaled. Zeros and nulls each get their own bin.
_BINS_PER_LOG_UNIT = 4
# Lower bound on a bin's share, to avoid log(0) for empty bins.
_MIN_SHARE = 1e-4


def measure_drift(trips: DataFrame, dataset: Dataset) -> DataFrame:
    """Compute the month-over-month PSI of miles, seconds, fares and tips for each source month.

    The bins are fixed, so one pass builds the histograms for all months. A month is omitted if the
    previous calendar month has no trips.
    """
    measures = trips.select(
        "source_month",
        finite_or_null(dataset.miles).alias("miles"),
        seconds_between(dataset.pickup_time, dataset.dropoff_time).alias("seconds"),
        finite_or_null(dataset.fare).alias("fare"),
        finite_or_null(dataset.tip).alias("tip"),
    )
    bin_expr = (
        f"int(sign(value)) * ceil(log1p(abs(value)) * {_BINS_PER_LOG_UNIT}) AS bin"
    )
    counts = (
        measures.unpivot("source_month", None, "measure", "value")
        .groupBy("source_month", "measure", F.expr(bin_expr))
        .count()
    )

    stack_args = "source_month, count, 0L, add_months(source_month, 1), 0L, count"
    window = Window.partitionBy("source_month", "measure")
    bins = (
        counts.selectExpr(
            "measure", "bin", f"stack(2, {stack_args}) AS (source_month, new, old)"
        )
        .groupBy("source_month", "measure", "bin")
        .agg(F.sum("new").alias("new"), F.sum("old").alias("old"))
        .withColumns(
            {
                "trips": F.sum("new").over(window),
                "trips_before": F.sum("old").over(window),
            }
        )
        .filter("trips > 0 AND trips_before > 0")
    )
    current_share = F.greatest(F.expr("new / trips"), F.lit(_MIN_SHARE))
    previous_share = F.greatest(F.expr("old / trips_before"), F.lit(_MIN_SHARE))
    psi = F.sum((current_share - previous_share) * F.ln(current_share / previous_share))
    return bins.groupBy("source_month", "measure", "trips", "trips_before").agg(
        psi.alias("stability_index"), (psi >= PSI_THRESHOLD).alias("has_shifted")
    )


def monthly_value_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report month-over-month drift in distances, durations, fares and tips."""
    return union_datasets(Inputs(spark, data_dir).all_trips(), measure_drift)
