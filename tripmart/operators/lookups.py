"""Dimension lookups that resolve a trip's surrogate keys or count its matching dimension rows.

A code list is a handful of constants, so it is applied as an expression and its filter is pushed
down to the Parquet scan. The zone and date dimensions are joined, and all roles of a dimension
reuse the same broadcast.
"""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.barriers import pushdown_barrier
from tripmart.functions.times import to_epoch_day, day_of
from tripmart.operators.broadcast import broadcast_if_small
from tripmart.plans.datasets import FramesByDataset, Dataset, Lookup
from tripmart.schemas import union_all
from tripmart.sources.code_lists import CODE_LISTS
from tripmart.sources.dimensions import Dimensions, to_member_schema


def business_key(lookup: Lookup) -> Column:
    """Return a trip's business key for a lookup: a code, a location ID or a date."""
    return day_of(lookup.column) if lookup.dimension == "date" else F.col(lookup.column)


def attach_surrogate_keys(
    trips: DataFrame, lookups: Iterable[Lookup], dimensions: Dimensions
) -> DataFrame:
    """Add the surrogate key of every lookup.

    Null keys never match. A trip that fails a required lookup is dropped, and a trip that matches
    several dimension rows fans out to one row per match.
    """
    key_exprs = []
    for lookup in lookups:
        if code_list := CODE_LISTS.get(lookup.dimension):
            key_exprs.append(f"{code_list.key_of(lookup.column)} AS {lookup.key}")
            if lookup.required:
                trips = trips.filter(code_list.lists(lookup.column))
        else:
            lookup_df = dimensions.keys_by_code[lookup.dimension]
            how = "inner" if lookup.required else "left"
            trips = _join_lookup(trips, _join_key(lookup), lookup_df, how, lookup.key)
    return trips.selectExpr("*", *key_exprs)


def attach_zone_attribute(
    df: DataFrame, zones: DataFrame, key_col: str, attribute: str, output_col: str
) -> DataFrame:
    """Join ``zones`` on the surrogate key ``key_col`` and add ``attribute`` as ``output_col``."""
    lookup_df = broadcast_if_small(zones.select("taxi_zone_key", attribute))
    return _join_lookup(df, F.col(key_col), lookup_df, "left", output_col)


def attach_labels(
    fact: DataFrame, lookups: Iterable[Lookup], dimensions: Dimensions
) -> DataFrame:
    """Add a ``<NAME>_LABEL`` column with the dimension member's name for each lookup."""
    for lookup in lookups:
        members = to_member_schema(dimensions.table(lookup.dimension), lookup.dimension)
        labels = broadcast_if_small(members.select("member_key", "member_name"))
        fact = _join_lookup(
            fact, F.col(lookup.key), labels, "left", f"{lookup.name.upper()}_LABEL"
        )
    return fact


def count_matches(
    trips: DataFrame, lookups: Iterable[Lookup], dimensions: Dimensions
) -> DataFrame:
    """Add a ``lookup.matches`` column with the number of matching dimension rows for each lookup.

    Unlike :func:`attach_surrogate_keys`, this never drops or duplicates trips.
    """
    count_exprs, temp_cols = [], []
    for lookup in lookups:
        if code_list := CODE_LISTS.get(lookup.dimension):
            count_exprs.append(
                f"IF({code_list.lists(lookup.column)}, 1L, 0L) AS {lookup.matches}"
            )
        else:
            temp_cols.append(f"{lookup.name}_listings")
            lookup_df = dimensions.listings_by_code[lookup.dimension]
            trips = _join_lookup(
                trips, _join_key(lookup), lookup_df, "left", temp_cols[-1]
            )
            count_exprs.append(f"coalesce({temp_cols[-1]}, 0L) AS {lookup.matches}")
    return trips.selectExpr("*", *count_exprs).drop(*temp_cols)


def first_failed_lookup(lookups: Sequence[Lookup]) -> Column:
    """Return the first unmatched lookup's name, or null. Use after :func:`count_matches`."""
    cases = " ".join(
        f"WHEN {lookup.matches} = 0 THEN '{lookup.name}'" for lookup in lookups
    )
    return F.expr(f"CASE {cases} END")


def fact_row_count(lookups: Sequence[Lookup]) -> Column:
    """Return the number of fact rows a trip produces. Use after :func:`count_matches`."""
    factors = (
        lookup.matches if lookup.required else f"greatest({lookup.matches}, 1)"
        for lookup in lookups
    )
    return F.expr(" * ".join(factors))


def count_code_uses(
    trips: FramesByDataset, dimension: str, suffix: str, once_per_trip: bool = False
) -> DataFrame:
    """Count references to each non-null dimension ``code``, in ``<dataset>_<suffix>`` columns.

    A trip is counted once per role that references the code, unless ``once_per_trip`` is set.
    """

    def explode_codes(dataset: Dataset) -> DataFrame:
        codes = [business_key(lookup) for lookup in dataset.roles_of(dimension)]
        if once_per_trip:
            codes = [_null_if_in(code, codes[:i]) for i, code in enumerate(codes)]
        dataset_flags = (F.lit(other is dataset).alias(other.name) for other in trips)
        return trips[dataset].select(
            F.explode(F.array(*codes)).alias("code"), *dataset_flags
        )

    counts = (
        F.count_if(dataset.name).alias(f"{dataset.name}_{suffix}") for dataset in trips
    )
    return (
        union_all(map(explode_codes, trips))
        .filter("code IS NOT NULL")
        .groupBy("code")
        .agg(*counts)
    )


def _null_if_in(value: Column, others: Sequence[Column]) -> Column:
    is_distinct = reduce(
        operator.and_, (~value.eqNullSafe(other) for other in others), F.lit(True)
    )
    return F.when(is_distinct, value)


def _join_key(lookup: Lookup) -> Column:
    """Return a trip's location ID or epoch day, matching the join keys in :class:`Dimensions`."""
    return (
        to_epoch_day(lookup.column)
        if lookup.dimension == "date"
        else F.col(lookup.column)
    )


def _join_lookup(
    df: DataFrame, join_key: Column, lookup_df: DataFrame, how: str, output_col: str
) -> DataFrame:
    """Join ``join_key`` to the first ``lookup_df`` column and add the second as ``output_col``."""
    joined = df.join(
        lookup_df.toDF("role_code", "role_value"), join_key == F.col("role_code"), how
    )
    lookup_value = pushdown_barrier("role_value").alias(output_col)
    return joined.select(F.expr("* EXCEPT (role_code, role_value)"), lookup_value)
