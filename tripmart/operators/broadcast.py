"""Helpers that check a DataFrame's size before applying a broadcast join hint."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# On-disk size in bytes. Compressed Parquet can expand tenfold as an in-memory hash table.
BROADCAST_LIMIT = 32 * 1024 * 1024


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, based on input file sizes and inflated by joins."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to ``df`` if its estimated size is within ``BROADCAST_LIMIT``.

    Larger DataFrames fall back to a shuffle join, where adaptive query execution handles skew.
    """
    return F.broadcast(df) if estimate_size_bytes(df) <= BROADCAST_LIMIT else df


def broadcast_if_few_rows(df: DataFrame, row_count: int) -> DataFrame:
    """Like :func:`broadcast_if_small`, for numeric-only DataFrames with a known row count."""
    row_bytes = 8 * (len(df.columns) + 1)
    return F.broadcast(df) if row_count * row_bytes <= BROADCAST_LIMIT else df
