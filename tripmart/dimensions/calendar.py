"""Extend the manually maintained date dimension with missing trip dates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators.lookups import count_code_uses
from tripmart.plans.datasets import FramesByDataset
from tripmart.schemas import conform_to_schema
from tripmart.scratch import materialize, create_scratch_folder
from tripmart.sources.csv_files import write_csv
from tripmart.sources.dimensions import CALENDAR_COLUMNS
from tripmart.sources.inputs import Inputs

# The block size exceeds the range of yyyymmdd values for all representable timestamps.
_KEY_BLOCK = 10**10


def find_missing_dates(
    trips_by_dataset: FramesByDataset, calendar_df: DataFrame
) -> DataFrame:
    """Return trip dates missing from the calendar, each with a new key and reference counts.

    The key is the date as a yyyymmdd integer. If that collides with a mistyped existing key, it is
    offset into the first key block that the calendar does not use.
    """
    counts_df = count_code_uses(
        trips_by_dataset, "date", suffix="uses"
    ).withColumnRenamed("code", "full_date")
    yyyymmdd = F.expr(
        "year(full_date) * 10000L + month(full_date) * 100 + day(full_date)"
    )
    missing_df = counts_df.join(calendar_df, "full_date", "left_anti")
    missing_df = missing_df.withColumn("number", F.pmod(yyyymmdd, _KEY_BLOCK))

    used_keys_df = calendar_df.selectExpr("date_key AS number", "true AS is_taken")
    used_blocks_df = calendar_df.filter("date_key >= 0").selectExpr(
        f"date_key DIV {_KEY_BLOCK} AS block"
    )
    free_blocks_df = used_blocks_df.selectExpr("block + 1 AS block").join(
        used_blocks_df, "block", "left_anti"
    )
    key_offset = free_blocks_df.agg(F.min("block") * _KEY_BLOCK).scalar()
    return missing_df.join(used_keys_df, "number", "left").select(
        "full_date",
        (F.col("number") + F.when(F.col("is_taken"), key_offset).otherwise(0)).alias(
            "date_key"
        ),
        F.date_format("full_date", "EEEE").alias("day_name"),
        *(f"{dataset.name}_uses" for dataset in trips_by_dataset),
    )


def calendar_extension(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a date dimension CSV file that covers every trip date and return the added dates."""
    inputs = Inputs(spark, data_dir)
    new_dates_df = materialize(find_missing_dates(inputs.all_trips(), inputs.calendar))
    extended_df = inputs.calendar.unionByName(
        conform_to_schema(new_dates_df, CALENDAR_COLUMNS)
    )
    write_csv(
        extended_df, f"{out_dir or create_scratch_folder(spark)}/date_dim_extended.csv"
    )
    return new_dates_df
