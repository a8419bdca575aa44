"""Plausibility checks for invalid trip times, distances and fares that lookups do not catch."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.numbers import finite_or_null
from tripmart.functions.times import SECONDS_PER_DAY, seconds_between
from tripmart.plans.datasets import Dataset
from tripmart.plans.facts import union_datasets
from tripmart.scratch import create_scratch_folder
from tripmart.session import map_concurrently
from tripmart.sinks.folders import overwrite_folder
from tripmart.sources.inputs import Inputs

# Equivalent to a maximum average speed of 100 mph.
MIN_SECONDS_PER_MILE = 36


def _build_failure_conditions(dataset: Dataset) -> dict[str, Column]:
    """Map each check name to its failure condition. A null result does not count as a failure."""
    duration = seconds_between(dataset.pickup_time, dataset.dropoff_time)
    miles = finite_or_null(dataset.miles)
    fare = finite_or_null(dataset.fare)
    return {
        "missing_time": duration.isNull(),
        "not_forward": duration <= 0,
        "over_a_day": duration > SECONDS_PER_DAY,
        "bad_distance": miles.isNull() | (miles <= 0),
        "too_fast": (duration > 0) & (duration < miles * MIN_SECONDS_PER_MILE),
        "bad_fare": fare.isNull() | (fare < 0),
    }


def find_implausible_trips(trips: DataFrame, dataset: Dataset) -> DataFrame:
    """Return the raw trips that fail any check, listing all failures in ``failed_checks``."""
    failed_checks = [
        F.when(condition, name)
        for name, condition in _build_failure_conditions(dataset).items()
    ]
    implausible_trips = trips.filter(F.coalesce(*failed_checks).isNotNull())
    return implausible_trips.withColumn(
        "failed_checks", F.array_compact(F.array(*failed_checks))
    )


def count_failures(trips: DataFrame, dataset: Dataset) -> DataFrame:
    """Count checked and failed trips per source month and check."""
    checks = _build_failure_conditions(dataset)
    monthly_counts = trips.groupBy("source_month").agg(
        F.count("*").alias("checked"),
        *(F.count_if(condition).alias(name) for name, condition in checks.items()),
    )
    check_counts = monthly_counts.unpivot(
        ["source_month", "checked"], list(checks), "check_name", "failed"
    )
    return check_counts.select("source_month", "check_name", "checked", "failed")


def trip_plausibility(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine the raw trips with implausible times, distances or fares, and count them."""
    trips = Inputs(spark, data_dir).all_trips()
    out_dir = out_dir or create_scratch_folder(spark)

    def quarantine(dataset: Dataset) -> None:
        implausible_trips = find_implausible_trips(trips[dataset], dataset)
        overwrite_folder(
            implausible_trips, f"{out_dir}/quarantine/{dataset.name}_implausible"
        )

    map_concurrently(spark, quarantine, trips)
    return union_datasets(trips, count_failures)
