"""Lazy transformations from raw trips to fact rows, and from fact rows to warehouse rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.conversions import convert_or_fail
from tripmart.operators.lookups import (
    attach_surrogate_keys,
    count_matches,
    first_failed_lookup,
)
from tripmart.plans.datasets import ROUTE_KEYS, FramesByDataset, Dataset
from tripmart.schemas import require_columns, union_all, uppercase_column_names
from tripmart.sources.dimensions import Dimensions


def build_fact(
    trips: DataFrame,
    dataset: Dataset,
    dimensions: Dimensions,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Replace the codes, location IDs and dates of raw trips with surrogate keys.

    Other columns keep their raw types. ``carry`` lists pass-through columns to append after the
    fact columns. ``trips`` may be a stream, and is not shuffled if the dimensions are small.
    """
    source_col_by_key = {lookup.key: lookup.column for lookup in dataset.lookups}
    required_cols = (source_col_by_key.get(name, name) for name in dataset.fact_columns)
    require_columns(trips, required_cols, f"the raw {dataset.name} trips")
    keyed_trips = attach_surrogate_keys(trips, dataset.lookups, dimensions)
    return keyed_trips.selectExpr(
        *(f"{name} AS {name}" for name in (*dataset.fact_columns, *carry))
    )


def find_rejected_trips(
    trips: DataFrame, dataset: Dataset, dimensions: Dimensions
) -> DataFrame:
    """Return the raw trips :func:`build_fact` drops, with the first failed lookup as ``reason``."""
    with_counts = count_matches(trips, dataset.required_lookups, dimensions)
    with_reason = with_counts.select(
        *trips.columns, first_failed_lookup(dataset.required_lookups).alias("reason")
    )
    return with_reason.filter("reason IS NOT NULL")


def conform_to_table_schema(staged: DataFrame, dataset: Dataset) -> DataFrame:
    """Reorder and cast staged fact columns to the warehouse table schema, matching by name.

    Missing columns are filled with nulls, and a value that cannot be converted fails the job.
    """
    staged = uppercase_column_names(staged)
    source_types = dict(staged.dtypes)
    return staged.selectExpr(
        *(
            (
                f"{convert_or_fail(name, source_types[name], data_type)} AS {name}"
                if name in source_types
                else f"CAST(NULL AS {data_type}) AS {name}"
            )
            for name, data_type in dataset.table_columns.items()
        )
    )


def to_common_columns(fact: DataFrame, dataset: Dataset) -> DataFrame:
    """Project a fact table onto the common schema shared by all services."""
    main_payment, *extras = dataset.payments
    total_paid = " + ".join(
        [main_payment, *(f"coalesce({extra}, 0)" for extra in extras)]
    )
    return fact.selectExpr(
        f"{dataset.provider.key} AS provider_key",
        f"{dataset.lookup('pickup_date').key} AS pickup_date_key",
        *(f"{key} AS {key}" for key in ROUTE_KEYS),
        f"{dataset.pickup_time} AS pickup_datetime",
        f"{dataset.dropoff_time} AS dropoff_datetime",
        f"{dataset.miles} AS miles",
        f"{dataset.fare} AS fare",
        f"{dataset.tip} AS tip",
        f"{total_paid} AS total_paid",
    )


def union_datasets(
    frames: FramesByDataset, transform: Callable[..., DataFrame], *args: object
) -> DataFrame:
    """Union the results of ``transform(df, dataset, *args)``, prepending a ``dataset`` column."""
    return union_all(
        transform(df, dataset, *args).select(F.lit(dataset.name).alias("dataset"), "*")
        for dataset, df in frames.items()
    )


def conform_facts(facts: FramesByDataset) -> DataFrame:
    """Union several fact tables using the common schema."""
    return union_datasets(facts, to_common_columns)
