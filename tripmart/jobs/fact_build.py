"""Build and write star-schema fact tables from raw trips."""

from pyspark.sql import DataFrame, SparkSession

from tripmart.plans.datasets import FHVHV, GREEN, Dataset
from tripmart.plans.facts import build_fact
from tripmart.scratch import create_scratch_folder
from tripmart.sinks.folders import overwrite_folder
from tripmart.sources.dimensions import DimensionFiles
from tripmart.sources.inputs import Inputs
from tripmart.sources.raw_files import read_raw


def write_fact(
    spark: SparkSession,
    dataset: Dataset,
    raw_path: str,
    output_path: str,
    dimension_files: DimensionFiles,
    file_count: int | None = None,
) -> DataFrame:
    """Build the fact table from the raw Parquet at ``raw_path`` and return the written rows.

    Overwrites ``output_path`` with ``file_count`` evenly sized files. The default is the dataset's
    configured count regardless of input size, so increase it for large inputs. If neither is set,
    one file is written per input split, with no shuffle.
    """
    fact = build_fact(read_raw(spark, raw_path), dataset, dimension_files.read(spark))
    file_count = file_count or dataset.fact_files
    return overwrite_folder(
        fact.repartition(file_count) if file_count else fact, output_path
    )


def _write_from_inputs(
    inputs: Inputs, dataset: Dataset, out_dir: str | None, file_count: int | None
) -> DataFrame:
    out_dir = out_dir or create_scratch_folder(inputs.spark)
    return write_fact(
        inputs.spark,
        dataset,
        raw_path=inputs.path(dataset.raw_table),
        output_path=f"{out_dir}/{dataset.output_folder}",
        dimension_files=DimensionFiles.export(inputs.dimensions, out_dir),
        file_count=file_count,
    )


def green_fact(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    file_count: int | None = None,
) -> DataFrame:
    """Write the green fact table, keeping trips that match all code, location and date lookups."""
    return _write_from_inputs(Inputs(spark, data_dir), GREEN, out_dir, file_count)


def fhvhv_fact(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    file_count: int | None = None,
) -> DataFrame:
    """Write the for-hire fact table from trips with a known license and locations, on any date."""
    return _write_from_inputs(Inputs(spark, data_dir), FHVHV, out_dir, file_count)
