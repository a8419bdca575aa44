"""Stages: named views over the source folders used to load the warehouse tables."""

import re

from pyspark.sql import DataFrame, SparkSession

from tripmart import files
from tripmart.sources.raw_files import read_raw

# Only files whose relative path fully matches this regular expression are loaded.
FILE_PATTERN = ".*parquet.*"


def create_stage(
    spark: SparkSession, view_name: str, folder: str, pattern: str = FILE_PATTERN
) -> DataFrame:
    """Create or replace a temp view over the Parquet files found recursively under ``folder``.

    Only files whose relative path matches ``pattern`` are included; other files are never opened.
    Raises ``FileNotFoundError`` if none match, since the load would silently truncate the table.
    """
    prefix = f"{files.qualify_path(spark, folder)}/"
    all_files = files.data_files(spark, folder)
    regex = re.compile(pattern, re.DOTALL)
    matched_files = [
        path for path in all_files if regex.fullmatch(path.removeprefix(prefix))
    ]
    if not matched_files:
        raise FileNotFoundError(f"No file below {folder} matches {pattern!r}.")

    # Listing the folder again is much cheaper than looking up each file individually.
    paths = [folder] if len(matched_files) == len(all_files) else matched_files
    stage_df = read_raw(spark, *paths, recursive=True)
    stage_df.createOrReplaceTempView(view_name)
    return stage_df
