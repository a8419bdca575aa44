"""Denormalized fact extracts for consumers that do not join the star schema."""

from pyspark.sql import DataFrame, SparkSession

from tripmart.operators.lookups import attach_labels
from tripmart.plans.datasets import FHVHV, GREEN, Dataset
from tripmart.sources.dimensions import Dimensions
from tripmart.sources.inputs import Inputs


def label_fact(fact: DataFrame, dataset: Dataset, dimensions: Dimensions) -> DataFrame:
    """Append code, zone and weekday labels and drop the foreign keys, preserving the row count."""
    foreign_keys = (lookup.key for lookup in dataset.lookups)
    return attach_labels(fact, dataset.lookups, dimensions).drop(*foreign_keys)


def labelled_green_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the green fact table with vendor, rate, payment, zone and weekday labels."""
    inputs = Inputs(spark, data_dir)
    return label_fact(inputs.fact(GREEN), GREEN, inputs.dimensions)


def labelled_fhvhv_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the for-hire fact table with operator, zone and weekday labels."""
    inputs = Inputs(spark, data_dir)
    return label_fact(inputs.fact(FHVHV), FHVHV, inputs.dimensions)
