"""Copies of the fact tables, partitioned for reporting queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.times import month_of
from tripmart.plans.datasets import FHVHV, Dataset
from tripmart.plans.facts import build_fact, conform_facts
from tripmart.scratch import create_scratch_folder
from tripmart.sinks.folders import overwrite_folder, overwrite_with_sized_files
from tripmart.sources.dimensions import Dimensions
from tripmart.sources.inputs import Inputs

MAX_ROWS_PER_FILE = 1_000_000

# Distribute consecutive rows round-robin. Each block starts at a hashed offset, so periodic
# patterns in a file do not cause task skew.
_ROW_POSITION_SQL = (
    "hash(_metadata.file_path, _metadata.row_index DIV 4096) + _metadata.row_index"
)


def write_fact_by_month(
    trips: DataFrame,
    dataset: Dataset,
    dimensions: Dimensions,
    path: str,
    max_rows: int = MAX_ROWS_PER_FILE,
) -> DataFrame:
    """Overwrite ``path`` with the fact table, partitioned by pickup month (including null).

    The ``place`` column, derived from a trip's position in its raw file, determines its output
    file. This distributes duplicate trips too and is deterministic across task retries. If the
    column is missing, ``trips`` must be a single Parquet scan.
    """
    trips_with_position = (
        trips
        if "place" in trips.columns
        else trips.withColumn("place", F.expr(_ROW_POSITION_SQL))
    )
    fact = build_fact(trips_with_position, dataset, dimensions, carry=["place"])
    fact_with_month = fact.withColumn("pickup_month", month_of(dataset.pickup_time))
    return overwrite_with_sized_files(
        fact_with_month, path, "pickup_month", "place", max_rows
    )


def summarise_month_partitions(fact: DataFrame, dataset: Dataset) -> DataFrame:
    """Count the rows and files in each partition written by :func:`write_fact_by_month`."""
    file_stats = fact.groupBy("pickup_month", "_metadata.file_name").agg(
        F.count("*").alias("fact_rows"),
        F.min(dataset.pickup_time).alias("first_pickup"),
        F.max(dataset.pickup_time).alias("last_pickup"),
    )
    return file_stats.groupBy("pickup_month").agg(
        F.sum("fact_rows").alias("fact_rows"),
        F.min("first_pickup").alias("first_pickup"),
        F.max("last_pickup").alias("last_pickup"),
        F.count("*").alias("data_files"),
    )


def partitioned_fact_write(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_rows: int = MAX_ROWS_PER_FILE,
) -> DataFrame:
    """Write the for-hire fact by pickup month in evenly sized files; return partition stats."""
    inputs = Inputs(spark, data_dir)
    path = f"{out_dir or create_scratch_folder(spark)}/fhvhv_trip_by_pickup_month"
    trips = inputs.trips(FHVHV, place=F.expr(_ROW_POSITION_SQL))
    fact = write_fact_by_month(trips, FHVHV, inputs.dimensions, path, max_rows)
    return summarise_month_partitions(fact, FHVHV)


def conformed_trips(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write both facts to one table with a conformed schema, partitioned by dataset."""
    trips = conform_facts(Inputs(spark, data_dir).all_facts())
    path = f"{out_dir or create_scratch_folder(spark)}/conformed_trips"
    return overwrite_folder(trips, path, partition_by=["dataset"])
