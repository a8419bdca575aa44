"""Helpers for declaring schemas, validating columns and conforming DataFrames to a schema."""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Ordered mapping of column names to Spark SQL types.
Columns = Mapping[str, str]

_NUMBER_TYPES = ("tinyint", "smallint", "int", "bigint", "float", "double")


class AmbiguousColumnsError(ValueError):
    """Two columns have names that differ only by case."""


def quoted(name: str) -> str:
    """Quote a column name, so that dots, spaces and backticks in it are taken literally."""
    return "`" + name.replace("`", "``") + "`"


def to_ddl(columns: Columns) -> str:
    """Return the columns as a DDL schema string."""
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in columns.items()
    )


def require_distinct_names(names: Iterable[str], source_name: str) -> None:
    """Raise :class:`AmbiguousColumnsError` if any column names collide when upper-cased."""
    case_variants = defaultdict(list)
    for name in names:
        case_variants[name.upper()].append(repr(name))
    collisions = [
        " and ".join(group) for group in case_variants.values() if len(group) > 1
    ]
    if collisions:
        raise AmbiguousColumnsError(
            f"Columns of {source_name} differ only by case: {'; '.join(collisions)}"
        )


def require_columns(df: DataFrame, names: Iterable[str], source_name: str) -> None:
    """Raise ``ValueError`` if ``df`` is missing any of the named columns, ignoring case."""
    actual_names = {name.upper() for name in df.columns}
    if missing := sorted({name.upper() for name in names} - actual_names):
        raise ValueError(
            f"Columns are missing from {source_name}: {', '.join(missing)}"
        )


def uppercase_column_names(df: DataFrame) -> DataFrame:
    """Upper-case every column name, since publishers change the casing from month to month."""
    require_distinct_names(df.columns, "the input")
    return df.toDF(*(name.upper() for name in df.columns))


def conform_to_schema(df: DataFrame, columns: Columns) -> DataFrame:
    """Select and cast ``columns``, matching names case-insensitively. Missing columns are null."""
    source_columns = {name.upper(): quoted(name) for name in df.columns}
    return df.selectExpr(
        *(
            f"CAST({source_columns.get(name.upper(), 'NULL')} AS {data_type}) AS {quoted(name)}"
            for name, data_type in columns.items()
        )
    )


def widen_to_schema(df: DataFrame, columns: Columns) -> DataFrame:
    """Like :func:`conform_to_schema`, but never narrow a numeric column's type.

    The wider of the source and declared numeric types is used; source floats become doubles.
    """
    source_types = {name.upper(): data_type for name, data_type in df.dtypes}

    def widen_type(declared_type: str, source_type: str | None) -> str:
        if declared_type not in _NUMBER_TYPES or source_type not in _NUMBER_TYPES:
            return declared_type
        return (
            "double"
            if source_type == "float"
            else max(declared_type, source_type, key=_NUMBER_TYPES.index)
        )

    return conform_to_schema(
        df,
        {
            name: widen_type(columns[name], source_types.get(name.upper()))
            for name in columns
        },
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by name. All must have the same column names."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], columns: Columns
) -> DataFrame:
    """Create a small DataFrame from Python rows via Arrow, so the optimizer knows its size.

    A plain list would become an RDD of unknown size that needs Python workers to be read.
    """
    schema = StructType.fromDDL(to_ddl(columns))
    records = [dict(zip(columns, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
