"""Arithmetic on amounts that may be null, NaN or infinite."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(col_name: str) -> Column:
    """Check whether the column is finite. Spark orders NaN above infinity."""
    return F.expr(f"abs(double({col_name})) < double('Infinity')")


def is_positive(col_name: str) -> Column:
    """Check whether the column is finite and positive. Supports Parquet predicate pushdown."""
    value = F.col(col_name)
    return (value > 0) & (value < math.inf)


def finite_or_null(col_name: str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(col_name), F.col(col_name))


def positive_or_null(col_name: str) -> Column:
    """Return the value if it is finite and positive, otherwise null."""
    return F.when(is_positive(col_name), F.col(col_name))


def round_to_cents(amount: Column) -> Column:
    """Round the amount to cents, treating null as zero."""
    return F.coalesce(F.round(amount, 2), F.lit(0.0))


def money_sum(col_name: str) -> Column:
    """Sum the column's finite values and round to cents. Return zero if there are none."""
    return round_to_cents(F.sum(finite_or_null(col_name)))
