"""Infer the column types of CSV files from their string values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.schemas import Columns, quoted

# A SQL predicate on ``text`` for each type, in order of precedence. The fallback type is text.
_TYPE_PREDICATES = {
    "integer": r"text RLIKE r'\A[+-]?\d+\z' AND try_cast(text AS bigint) IS NOT NULL",
    "float": r"text RLIKE r'\A[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\z'",
    "boolean": r"text RLIKE r'(?i)\A(true|false)\z'",
    "date": r"text RLIKE r'\A\d{4}-\d\d-\d\d\z' AND try_cast(text AS date) IS NOT NULL",
}
_SPARK_TYPES = {
    "integer": "bigint",
    "float": "double",
    "boolean": "boolean",
    "date": "date",
    "text": "string",
}


def infer_types(df: DataFrame) -> DataFrame:
    """Return the inferred type and non-null count of each string column.

    Scans all rows and picks the first type that matches every non-null value. A column with no
    non-null values is inferred as text.
    """
    # Add an all-null row so that every column is reported even when the input is empty.
    null_row_df = df.sparkSession.range(1).select(*(F.lit(None) for _ in df.columns))
    row_values = F.array(*map(quoted, df.columns))
    unpivoted_df = df.union(null_row_df).select(
        F.posexplode(row_values).alias("position", "text")
    )
    when_clauses = " ".join(
        f"WHEN bool_and({predicate}) FILTER (WHERE text IS NOT NULL) THEN '{type_name}'"
        for type_name, predicate in _TYPE_PREDICATES.items()
    )
    column_stats_df = unpivoted_df.groupBy("position").agg(
        F.expr(f"CASE {when_clauses} ELSE 'text' END AS inferred_type"),
        F.count("text").alias("filled_rows"),
    )
    return column_stats_df.select(
        F.get(F.lit(df.columns), "position").alias("column_name"),
        (F.col("position") + 1).alias("ordinal"),
        "inferred_type",
        "filled_rows",
    )


def infer_spark_types(df: DataFrame) -> Columns:
    """Map each column name to the Spark type inferred by :func:`infer_types`."""
    type_rows = infer_types(df).orderBy("ordinal").collect()
    return {row.column_name: _SPARK_TYPES[row.inferred_type] for row in type_rows}
