"""Publish dimension tables alongside the facts, so that keys can be resolved to labels."""

from pyspark.sql import DataFrame, SparkSession

from tripmart.schemas import union_all
from tripmart.scratch import create_scratch_folder
from tripmart.session import map_concurrently
from tripmart.sinks.folders import overwrite_folder
from tripmart.sources.dimensions import (
    DIMENSION_NAMES,
    DimensionFiles,
    Dimensions,
    to_member_schema,
)
from tripmart.sources.inputs import Inputs


def publish_dimensions(dimensions: Dimensions, folder: str) -> DataFrame:
    """Write each dimension to ``dim_NAME`` under ``folder`` and return all their members."""

    def publish(name: str) -> DataFrame:
        return to_member_schema(
            overwrite_folder(dimensions.table(name), f"{folder}/dim_{name}"), name
        )

    return union_all(
        map_concurrently(dimensions.zones.sparkSession, publish, DIMENSION_NAMES)
    )


def dimension_bundle(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish all seven dimensions: zone and date from CSV files, the rest from built-in values."""
    out_dir = out_dir or create_scratch_folder(spark)
    dimension_files = DimensionFiles.export(Inputs(spark, data_dir).dimensions, out_dir)
    return publish_dimensions(dimension_files.read(spark), f"{out_dir}/dimensions")
