"""Helpers for deliveries: raw trip files, each identified by its source month and ingest date.

There is one delivery per published file regardless of row count, so they can be collected and
iterated on the driver. Their dates are passed as strings, as in folder names and journals.
"""

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tripmart.operators.broadcast import broadcast_if_small
from tripmart.plans.datasets import DELIVERY_COLUMNS
from tripmart.schemas import Columns, conform_to_schema, create_literal_df


class Delivery(NamedTuple):
    """One published file. Deliveries sort in ingestion order."""

    ingest_date: str
    source_month: str


def count_trips_by_delivery(trips: DataFrame) -> dict[Delivery, int]:
    """Return the trip count of each delivery, in ingestion order."""
    counts = trips.groupBy(*DELIVERY_COLUMNS).count()
    formatted = counts.selectExpr(
        "string(ingest_date)", "string(source_month)", "count"
    )
    return {
        Delivery(day, month): count for day, month, count in sorted(formatted.collect())
    }


def get_previous_deliveries(deliveries: Iterable[Delivery]) -> dict[Delivery, Delivery]:
    """Map each delivery that republishes a month to the delivery it supersedes."""
    latest_by_month, previous = {}, {}
    for delivery in sorted(deliveries):
        if delivery.source_month in latest_by_month:
            previous[delivery] = latest_by_month[delivery.source_month]
        latest_by_month[delivery.source_month] = delivery
    return previous


def create_df_with_dates(
    spark: SparkSession, rows: Iterable[Sequence], schema: Columns
) -> DataFrame:
    """Create a small DataFrame with ``schema`` from Python rows, casting date strings to dates."""
    raw_schema = {
        name: "string" if dtype == "date" else dtype for name, dtype in schema.items()
    }
    return conform_to_schema(create_literal_df(spark, rows, raw_schema), schema)


def select_deliveries(
    trips: DataFrame, deliveries: Sequence[tuple], extra_cols: Columns | None = None
) -> DataFrame:
    """Filter trips to the given ``deliveries``, pruning files from other ingest dates.

    Each item is an ingest date and a source month, followed by values for ``extra_cols``, which are
    added to that delivery's trips. A delivery listed twice yields its trips twice.
    """
    schema = {**dict.fromkeys(Delivery._fields, "date"), **(extra_cols or {})}
    deliveries_df = create_df_with_dates(trips.sparkSession, deliveries, schema)
    dates_sql = ", ".join(sorted({f"DATE '{day}'" for day, *_ in deliveries})) or "NULL"
    return trips.filter(f"ingest_date IN ({dates_sql})").join(
        broadcast_if_small(deliveries_df), list(DELIVERY_COLUMNS)
    )


def select_republication_pairs(
    trips: DataFrame, previous: Mapping[Delivery, Delivery]
) -> DataFrame:
    """Select the trips of both the newer and the superseded delivery for each pair in ``previous``.

    ``compared_on`` is the ingest date of the newer delivery, and ``is_newer`` flags its trips.
    Most months are delivered only once and are not read.
    """
    tagged_deliveries = [
        (*delivery, newer.ingest_date, delivery == newer)
        for newer, older in previous.items()
        for delivery in (newer, older)
    ]
    return select_deliveries(
        trips, tagged_deliveries, {"compared_on": "date", "is_newer": "boolean"}
    )
