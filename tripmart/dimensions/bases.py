"""The dispatch base dimension, derived from for-hire trips."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.text import ascii_upper
from tripmart.operators.numbering import add_row_numbers
from tripmart.plans.datasets import FHVHV
from tripmart.scratch import create_scratch_folder
from tripmart.sinks.folders import overwrite_folder
from tripmart.sources.inputs import Inputs


def derive_bases(trips_df: DataFrame) -> DataFrame:
    """Return one row per dispatching or originating base number, trimmed and uppercased.

    Surrogate keys are assigned in order of first ingest date, so later loads never change a key.
    """
    stack_args = "dispatching_base_num, 1, 0, originating_base_num, 0, 1"
    unpivoted_df = trips_df.selectExpr(
        "ingest_date AS first_ingest_date",
        f"stack(2, {stack_args}) AS (base_num, dispatched, originated)",
    )
    aggs = (
        F.min("first_ingest_date").alias("first_ingest_date"),
        F.sum("dispatched").alias("dispatched"),
        F.sum("originated").alias("originated"),
    )
    # Pre-aggregate by raw value to normalize once per distinct value instead of once per trip.
    raw_bases_df = (
        unpivoted_df.groupBy("base_num").agg(*aggs).filter("trim(base_num) != ''")
    )
    bases_df = raw_bases_df.groupBy(
        ascii_upper(F.trim("base_num")).alias("base_num")
    ).agg(*aggs)
    keyed_df = add_row_numbers(bases_df, ["first_ingest_date", "base_num"], "base_key")
    return keyed_df.select(
        "base_num", "base_key", "first_ingest_date", "dispatched", "originated"
    )


def base_dimension(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the dispatch base dimension, with surrogate keys that are stable across later loads."""
    bases_df = derive_bases(Inputs(spark, data_dir).trips(FHVHV))
    return overwrite_folder(
        bases_df, f"{out_dir or create_scratch_folder(spark)}/dimensions/dim_base"
    )
