"""Writers for plain Parquet folders."""

import math
import re
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart import files
from tripmart.operators.broadcast import broadcast_if_small
from tripmart.schemas import create_literal_df

MAX_WRITE_TASKS = 20_000

# A task slightly over its row limit writes a tiny extra file. Tasks are therefore sized below
# capacity, using a fill ratio plus a few standard deviations of headroom for row count variance.
_TARGET_FILL_RATIO = 0.99
_HEADROOM_STDDEVS = 4
# Matches data files, markers, temporary and checksum files, and partition folders.
_SPARK_OUTPUT_PATTERN = re.compile(r"part-|[_.]|\w+=")


def check_safe_to_overwrite(df: DataFrame, path: str) -> None:
    """Raise if overwriting ``path`` would delete inputs of ``df`` or anything but Spark output.

    Spark clears the target path before reading any input, regardless of its contents.
    """
    spark = df.sparkSession
    if not files.exists(spark, path):
        return
    folder = files.qualify_path(spark, path)
    if any(
        f"{files.from_uri(uri)}/".startswith(f"{folder}/") for uri in df.inputFiles()
    ):
        raise ValueError(f"Cannot replace {path}: the new rows are read from there.")
    if files.exists(spark, f"{path}/_SUCCESS"):
        return
    for name in files.list_child_names(spark, path):
        if not _SPARK_OUTPUT_PATTERN.match(name):
            raise ValueError(f"Cannot replace {path}: {name} is not earlier output.")


def overwrite_folder(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), **options: str | int
) -> DataFrame:
    """Overwrite ``path`` with ``df`` and return a DataFrame over the written files.

    ``options`` are passed to Spark's Parquet writer. A failed write leaves the folder empty; use
    :mod:`tripmart.sinks.tables` if the overwrite must be atomic.
    """
    check_safe_to_overwrite(df, path)
    writer = df.write.options(partitionOverwriteMode="static", **options)
    writer.parquet(path, mode="overwrite", partitionBy=list(partition_by) or None)
    written_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return written_df.select(*df.columns) if partition_by else written_df


def overwrite_partitions(df: DataFrame, path: str, *partition_cols: str) -> None:
    """Overwrite only the partitions present in ``df``, using dynamic partition overwrite."""
    writer = df.write.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path, mode="overwrite", partitionBy=list(partition_cols))


def overwrite_with_sized_files(
    df: DataFrame, path: str, partition_col: str, salt_col: str, max_rows: int
) -> DataFrame:
    """Write ``df`` partitioned by ``partition_col``, in evenly sized files of at most ``max_rows``.

    A column-pruned first pass counts the rows per partition. Tasks are allocated proportionally,
    so a skewed partition is written by many tasks and a small one yields a single file. Rows are
    assigned to tasks by the deterministic ``salt_col`` modulo the task count; it is not written.
    """
    check_safe_to_overwrite(df, path)
    spark = df.sparkSession
    partition_key = F.col(partition_col).cast("string")
    task_counts = _plan_tasks_per_folder(
        dict(df.groupBy(partition_key).count().collect()), max_rows
    )
    task_offsets = accumulate(task_counts.values(), initial=0)
    task_ranges_df = create_literal_df(
        spark,
        zip(task_counts, task_offsets, task_counts.values()),
        {"folder": "string", "first_task": "int", "tasks": "int"},
    )

    task_id = F.col("first_task") + F.pmod(salt_col, "tasks").cast("int")
    repartitioned_df = (
        df.join(
            broadcast_if_small(task_ranges_df),
            partition_key.eqNullSafe(F.col("folder")),
        )
        .repartitionById(max(sum(task_counts.values()), 1), task_id)
        .drop(salt_col, *task_ranges_df.columns)
    )
    writer = repartitioned_df.write.options(
        maxRecordsPerFile=max_rows, partitionOverwriteMode="static"
    )
    writer.parquet(path, mode="overwrite", partitionBy=partition_col)
    return spark.read.schema(repartitioned_df.schema).parquet(path)


def _plan_tasks_per_folder(
    row_counts: Mapping[str | None, int], max_rows: int
) -> dict[str | None, int]:
    """Allocate one task per file, or several files per task to limit the shuffle partition count."""
    files_per_task = math.ceil(sum(row_counts.values()) / max_rows / MAX_WRITE_TASKS)
    capacity = files_per_task * max_rows
    target_rows = capacity * _TARGET_FILL_RATIO - _HEADROOM_STDDEVS * math.sqrt(
        capacity
    )
    rows_per_task = max(target_rows, capacity / 2)
    return {
        partition: math.ceil(count / rows_per_task)
        for partition, count in row_counts.items()
    }
