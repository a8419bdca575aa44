"""Monthly profiles of every raw column, for detecting drift in the source data."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StringType, TimestampNTZType

from tripmart.functions.numbers import finite_or_null
from tripmart.functions.times import MICROS_PER_SECOND, to_micros
from tripmart.plans.datasets import DELIVERY_COLUMNS
from tripmart.plans.facts import union_datasets
from tripmart.schemas import conform_to_schema, quoted, union_all
from tripmart.sources.inputs import Inputs

_PROFILE_COLUMNS = {
    "source_month": "date",
    "column_name": "string",
    "row_count": "bigint",
    "null_count": "bigint",
    "distinct_count": "bigint",
    "min_number": "double",
    "max_number": "double",
    "min_time": "timestamp_ntz",
    "max_time": "timestamp_ntz",
    "max_length": "int",
}


def profile_columns(trips: DataFrame) -> DataFrame:
    """Compute row, null and exact distinct counts and min/max stats per source month and column.

    Columns of the same type are profiled together. Each column is still read only once, and
    values are shuffled in their native type after partial aggregation within each task.
    """
    columns_by_type = defaultdict(list)
    for field in trips.schema:
        if field.name.lower() not in DELIVERY_COLUMNS:
            columns_by_type[field.dataType].append(field.name.lower())
    return union_all(
        _profile_columns_of_type(trips, columns, data_type)
        for data_type, columns in columns_by_type.items()
    )


def _profile_columns_of_type(
    trips: DataFrame, columns: Sequence[str], data_type: DataType
) -> DataFrame:
    stack_args = ", ".join(
        f"{position}, {quoted(name)}" for position, name in enumerate(columns)
    )
    unpivoted = trips.selectExpr(
        "source_month", f"stack({len(columns)}, {stack_args}) AS (position, value)"
    )

    value_counts = _count_values(unpivoted)
    min_max_aggs = []
    if isinstance(data_type, NumericType):
        finite_value = finite_or_null("value")
        min_max_aggs = [
            F.min(finite_value).alias("min_number"),
            F.max(finite_value).alias("max_number"),
        ]
    elif isinstance(data_type, StringType):
        min_max_aggs = [F.max(F.length("value")).alias("max_length")]
    elif isinstance(data_type, TimestampNTZType):
        value_counts = _count_timestamps(unpivoted)
        min_max_aggs = [
            F.min("earliest").alias("min_time"),
            F.max("latest").alias("max_time"),
        ]

    profiles = value_counts.groupBy("source_month", "position").agg(
        F.get(F.lit(list(columns)), "position").alias("column_name"),
        F.expr("sum(count) AS row_count"),
        F.expr("sum(IF(different = 0, count, 0)) AS null_count"),
        F.expr("sum(different) AS distinct_count"),
        *min_max_aggs,
    )
    return conform_to_schema(profiles, _PROFILE_COLUMNS)


def _count_values(unpivoted: DataFrame) -> DataFrame:
    """Count rows per value. ``different`` is the distinct count: 0 for null, otherwise 1."""
    counts = unpivoted.groupBy("source_month", "position", "value").count()
    return counts.selectExpr("*", "IF(value IS NULL, 0, 1) AS different")


def _count_timestamps(unpivoted: DataFrame) -> DataFrame:
    """Like :func:`_count_values`, but with up to 64 distinct timestamps per row.

    A busy month has a trip every second, so timestamps that are whole seconds apart are packed
    into 64-bit bitmaps. This keeps the distinct count exact and the shuffle small.
    """
    bit_index = f"pmod(micros, {64 * MICROS_PER_SECOND}) DIV {MICROS_PER_SECOND}"
    return (
        unpivoted.withColumn("micros", to_micros("value"))
        .groupBy(
            "source_month",
            "position",
            F.expr(f"micros - {bit_index} * {MICROS_PER_SECOND}"),
        )
        .agg(
            F.expr("count(*) AS count"),
            F.expr(
                f"coalesce(bit_count(bit_or(shiftleft(1L, int({bit_index})))), 0) AS different"
            ),
            F.expr("min(value) AS earliest"),
            F.expr("max(value) AS latest"),
        )
    )


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile raw columns by month to spot drift in nulls, ranges and cardinality before a load."""
    trips = Inputs(spark, data_dir).all_trips()
    return union_datasets(trips, lambda df, _: profile_columns(df))
