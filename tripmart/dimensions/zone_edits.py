"""Apply changes to the zone dimension as an upsert (SCD Type 1) or as history (SCD Type 2).

A change sets all three attributes of a location as of its ``effective_date``, including nulls.
Changes without a location or date are ignored. Same-day ties go to the highest ``change_id``.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.operators.numbering import add_row_numbers
from tripmart.scratch import materialize, create_scratch_folder
from tripmart.sinks.folders import overwrite_folder
from tripmart.sources.csv_files import write_csv
from tripmart.sources.inputs import Inputs

ATTRIBUTES = ("borough", "zone_name", "service_zone")


def _filter_valid_changes(changes_df: DataFrame) -> DataFrame:
    return changes_df.dropna(subset=["locationid", "effective_date"])


def apply_zone_changes(zones_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Upsert each location's latest change into the zone dimension and add ``change_kind``.

    Existing surrogate keys are preserved. New locations get sequential keys above the current
    maximum, in ``locationid`` order.
    """
    latest_change = F.max_by(
        F.struct(*ATTRIBUTES), F.struct("effective_date", "change_id")
    )
    latest_df = (
        _filter_valid_changes(changes_df)
        .groupBy("locationid")
        .agg(latest_change.alias("edit"))
    )

    before = F.struct(*ATTRIBUTES)
    after = F.coalesce("edit", before)
    existing_df = zones_df.join(latest_df, "locationid", "left").select(
        "taxi_zone_key",
        "locationid",
        after.alias("edit"),
        F.when(after.eqNullSafe(before), "unchanged")
        .otherwise("updated")
        .alias("change_kind"),
    )

    new_zones_df = add_row_numbers(
        latest_df.join(zones_df, "locationid", "left_anti"), ["locationid"], "number"
    )
    max_key = zones_df.agg(F.coalesce(F.max("taxi_zone_key"), F.lit(0))).scalar()
    inserted_df = new_zones_df.select(
        (max_key + F.col("number")).alias("taxi_zone_key"),
        "locationid",
        "edit",
        F.lit("inserted").alias("change_kind"),
    )
    merged_df = existing_df.unionByName(inserted_df)
    return merged_df.select("taxi_zone_key", "locationid", "edit.*", "change_kind")


def build_zone_history(zones_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Build SCD Type 2 history per location, with ``valid_from`` inclusive, ``valid_to`` exclusive.

    An existing location's initial version comes from its lowest-keyed row and has a null
    (unbounded) ``valid_from``. No-op changes do not create a version. Changes are first
    deduplicated to one per location and day, which bounds the size of each window partition.
    """
    attributes = F.struct(*ATTRIBUTES)
    initial_df = (
        zones_df.dropna(subset=["locationid"])
        .groupBy("locationid")
        .agg(F.min_by(attributes, "taxi_zone_key").alias("attributes"))
    )
    daily_changes_df = (
        _filter_valid_changes(changes_df)
        .groupBy("locationid", F.col("effective_date").alias("valid_from"))
        .agg(F.max_by(attributes, "change_id").alias("attributes"))
    )
    version_window = Window.partitionBy("locationid").orderBy(
        F.asc_nulls_first("valid_from")
    )
    versions_df = (
        daily_changes_df.unionByName(initial_df, allowMissingColumns=True)
        .withColumn("in_force", F.lag("attributes").over(version_window))
        .filter("NOT (attributes <=> in_force)")
    )
    return versions_df.select(
        "locationid",
        F.row_number().over(version_window).alias("version_no"),
        "attributes.*",
        "valid_from",
        F.lead("valid_from").over(version_window).alias("valid_to"),
    ).withColumn("is_current", F.isnull("valid_to"))


def zone_dim_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert pending changes into the zone dimension and write the result to a new CSV file."""
    inputs = Inputs(spark, data_dir)
    merged_df = materialize(apply_zone_changes(inputs.zones, inputs.zone_changes))
    path = f"{out_dir or create_scratch_folder(spark)}/taxi_zone_dim_edited.csv"
    write_csv(merged_df.drop("change_kind"), path)
    return merged_df


def zone_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the zone dimension's SCD Type 2 history, with each version's validity period."""
    inputs = Inputs(spark, data_dir)
    path = f"{out_dir or create_scratch_folder(spark)}/dimensions/dim_zone_history"
    return overwrite_folder(build_zone_history(inputs.zones, inputs.zone_changes), path)
