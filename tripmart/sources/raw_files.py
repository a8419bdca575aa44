"""Read Parquet files using their embedded schemas, handling schema drift between files."""

import re
from collections import defaultdict
from functools import reduce
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StructType

from tripmart import files
from tripmart.schemas import require_distinct_names, uppercase_column_names
from tripmart.session import map_concurrently

# Spark error conditions raised when file schemas cannot be merged.
_SCHEMA_CONFLICT = re.compile("CANNOT_MERGE_|COLUMN_ALREADY_EXISTS")


class _PathGroup(NamedTuple):
    """Paths to read in one scan. ``root`` is set when they are a subset of that folder's files."""

    paths: tuple[str, ...]
    root: str | None = None


def read_raw(
    spark: SparkSession, *paths: str, recursive: bool = False, **extra_columns: Column
) -> DataFrame:
    """Read Parquet files and folders into one DataFrame with uppercase column names.

    Columns are matched by name, ignoring case and order. Numeric types are widened and missing
    columns are null. A file with column names that differ only by case is rejected. Files with the
    same schema share a scan, so plan size grows with the number of schemas rather than files.

    ``recursive`` reads all subfolders and disables partition discovery.
    ``extra_columns`` are added to each scan and may reference Spark's ``_metadata`` column.
    """
    paths_by_scan_key = defaultdict(list)
    # Footers are read on the executors. Only groups with schema conflicts are bisected and retried.
    groups = [_PathGroup((path,)) for path in paths]
    while groups:
        schemas = map_concurrently(
            spark, lambda group: _try_merge_schema(spark, group, recursive), groups
        )
        attempted_groups, groups = groups, []
        for group, schema in zip(attempted_groups, schemas):
            if schema is None:
                groups += _bisect_group(spark, group)
            else:
                paths_by_scan_key[schema, group.root] += group.paths

    # The schema with the most columns determines the column order, regardless of path order.
    scan_keys = sorted(
        paths_by_scan_key, key=lambda scan_key: (-len(scan_key[0]), scan_key[0].json())
    )
    dfs = (
        _reader(spark, root, recursive)
        .schema(schema)
        .parquet(*paths_by_scan_key[schema, root])
        for schema, root in scan_keys
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        (
            uppercase_column_names(
                df.withColumns(extra_columns) if extra_columns else df
            )
            for df in dfs
        ),
    )


def _reader(spark: SparkSession, root: str | None, recursive: bool) -> DataFrameReader:
    reader = spark.read.option("recursiveFileLookup", recursive)
    # Partition discovery needs basePath when reading individual files.
    is_partitioned = root and not recursive and files.exists(spark, root)
    return reader.option("basePath", root) if is_partitioned else reader


def _try_merge_schema(
    spark: SparkSession, group: _PathGroup, recursive: bool
) -> StructType | None:
    """Return the merged schema of the group's files, or ``None`` if their schemas conflict."""
    try:
        return (
            _reader(spark, group.root, recursive)
            .parquet(*group.paths, mergeSchema=True)
            .schema
        )
    except (PySparkException, Py4JJavaError) as error:
        if _SCHEMA_CONFLICT.search(str(error)):
            return None
        raise


def _bisect_group(spark: SparkSession, group: _PathGroup) -> list[_PathGroup]:
    root = group.root or group.paths[0]
    file_paths = group.paths if group.root else tuple(files.data_files(spark, root))
    if len(file_paths) == 1:
        require_distinct_names(
            _read_case_sensitive_names(spark, file_paths[0]), file_paths[0]
        )
        raise ValueError(f"The columns of {file_paths[0]} conflict with each other.")
    midpoint = len(file_paths) // 2
    return [
        _PathGroup(file_paths[:midpoint], root),
        _PathGroup(file_paths[midpoint:], root),
    ]


def _read_case_sensitive_names(spark: SparkSession, file_path: str) -> list[str]:
    case_sensitive_session = spark.newSession()
    case_sensitive_session.conf.set("spark.sql.caseSensitive", True)
    return case_sensitive_session.read.parquet(file_path).columns
