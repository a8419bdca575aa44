"""Report the column types inferred from the values in the dimension CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.schemas import union_all
from tripmart.scratch import create_scratch_folder
from tripmart.sources.csv_files import read_csv_text
from tripmart.sources.csv_types import infer_types
from tripmart.sources.dimensions import DimensionFiles
from tripmart.sources.inputs import Inputs


def csv_type_inference(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the zone and date dimensions as CSV, and report each column's inferred type."""
    dimensions = Inputs(spark, data_dir).dimensions
    exported_files = DimensionFiles.export(
        dimensions, out_dir or create_scratch_folder(spark)
    )
    return union_all(
        infer_types(read_csv_text(spark, path)).select(
            F.lit(table).alias("source_table"), "*"
        )
        for table, path in {
            "taxi_zone_dim": exported_files.zones,
            "date_dim": exported_files.calendar,
        }.items()
    )
