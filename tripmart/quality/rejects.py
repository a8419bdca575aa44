"""Quarantine trips that are silently dropped from the fact tables, and count them by reason."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators.lookups import count_matches, first_failed_lookup
from tripmart.plans.datasets import FHVHV, GREEN, Dataset
from tripmart.plans.facts import find_rejected_trips
from tripmart.scratch import create_scratch_folder
from tripmart.sinks.folders import overwrite_folder
from tripmart.sources.dimensions import Dimensions
from tripmart.sources.inputs import Inputs


def count_outcomes(
    trips: DataFrame, dataset: Dataset, dimensions: Dimensions
) -> DataFrame:
    """Count each month's trips by the first required lookup they fail, or as ``accepted``.

    Each optional lookup adds a ``no_NAME`` column counting trips whose foreign key would be null.
    """
    outcome = F.coalesce(
        first_failed_lookup(dataset.required_lookups), F.lit("accepted")
    )
    null_key_counts = (
        F.expr(f"count_if({lookup.matches} = 0) AS no_{lookup.name}")
        for lookup in dataset.lookups
        if not lookup.required
    )
    return (
        count_matches(trips, dataset.lookups, dimensions)
        .groupBy("source_month", outcome.alias("outcome"))
        .agg(F.count("*").alias("trips"), *null_key_counts)
    )


def _quarantine_and_count(inputs: Inputs, dataset: Dataset, out_dir: str) -> DataFrame:
    trips = inputs.trips(dataset)
    rejected_trips = find_rejected_trips(trips, dataset, inputs.dimensions)
    overwrite_folder(rejected_trips, f"{out_dir}/quarantine/{dataset.name}_rejects")
    return count_outcomes(trips, dataset, inputs.dimensions)


def green_rejects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine rejected green trips and count them by the first failed lookup."""
    return _quarantine_and_count(
        Inputs(spark, data_dir), GREEN, out_dir or create_scratch_folder(spark)
    )


def fhvhv_rejects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine rejected for-hire trips, and count trips and null date keys by outcome."""
    return _quarantine_and_count(
        Inputs(spark, data_dir), FHVHV, out_dir or create_scratch_folder(spark)
    )
