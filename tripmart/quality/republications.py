"""Report the differences between successive deliveries of a republished month."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.numbers import finite_or_null
from tripmart.plans.datasets import DELIVERY_COLUMNS, Dataset
from tripmart.plans.deliveries import (
    count_trips_by_delivery,
    create_df_with_dates,
    select_republication_pairs,
    get_previous_deliveries,
)
from tripmart.plans.facts import union_datasets
from tripmart.sources.inputs import Inputs

_SIZE_COLUMNS = {
    "ingest_date": "date",
    "source_month": "date",
    "delivered": "bigint",
    "previous_ingest_date": "date",
    "delivered_before": "bigint",
}


def diff_deliveries(trips: DataFrame, dataset: Dataset) -> DataFrame:
    """Compare each delivery with the previous delivery of the same month, as multisets of rows.

    Most months are delivered once and only need a row count. Only republished months are shuffled.
    """
    row_counts = count_trips_by_delivery(trips)
    previous_deliveries = get_previous_deliveries(row_counts)
    previous_stats = {
        newer: (older.ingest_date, row_counts[older])
        for newer, older in previous_deliveries.items()
    }
    delivery_rows = [
        (*delivery, count, *previous_stats.get(delivery, (None, 0)))
        for delivery, count in row_counts.items()
    ]

    unchanged_counts = (
        select_republication_pairs(trips, previous_deliveries)
        .groupBy("source_month", "compared_on", *dataset.trip_columns)
        .agg(F.expr("least(count_if(is_newer), count_if(NOT is_newer)) AS in_both"))
        .groupBy("source_month", F.col("compared_on").alias("ingest_date"))
        .agg(F.sum("in_both").alias("unchanged"))
    )
    return (
        create_df_with_dates(trips.sparkSession, delivery_rows, _SIZE_COLUMNS)
        .join(unchanged_counts, list(DELIVERY_COLUMNS), "left")
        .fillna({"unchanged": 0})
        .selectExpr(
            *DELIVERY_COLUMNS,
            "previous_ingest_date",
            "delivered",
            "unchanged",
            "delivered - unchanged AS added",
            "delivered_before - unchanged AS removed",
        )
    )


def sum_restatements(trips: DataFrame, dataset: Dataset) -> DataFrame:
    """Count changed trips and sum the net change per republication and amount column.

    Only trips present in both deliveries with no null identity columns are compared. A trip's
    amount is its largest charge minus its largest reversal, in whole cents, so duplicate rows do
    not count as restatements. Null and non-finite values are treated as zero.
    """
    paired_trips = select_republication_pairs(
        trips, get_previous_deliveries(count_trips_by_delivery(trips))
    )
    is_newer = F.col("is_newer")

    def get_net_cents(column_name: str, in_delivery: Column) -> Column:
        cents = F.when(in_delivery, F.rint(finite_or_null(column_name) * 100.0))
        return F.greatest(F.max(cents), F.lit(0)) + F.least(F.min(cents), F.lit(0))

    amount_changes = (
        paired_trips.dropna(subset=list(dataset.identity))
        .groupBy(
            "source_month", F.col("compared_on").alias("ingest_date"), *dataset.identity
        )
        .agg(
            F.expr("bool_or(is_newer) AND bool_or(NOT is_newer) AS in_both"),
            *(
                (get_net_cents(c, is_newer) - get_net_cents(c, ~is_newer)).alias(c)
                for c in dataset.amounts
            ),
        )
    )
    return (
        amount_changes.filter("in_both")
        .unpivot(list(DELIVERY_COLUMNS), list(dataset.amounts), "column_name", "cents")
        .groupBy(*DELIVERY_COLUMNS, "column_name")
        .agg(
            F.expr("count(*) AS trips_compared"),
            F.expr("count_if(cents != 0) AS trips_changed"),
            F.expr("coalesce(sum(cents), 0) / 100 AS net_change"),
        )
    )


def delivery_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rows each delivery added and removed relative to its month's previous delivery."""
    return union_datasets(Inputs(spark, data_dir).all_trips(), diff_deliveries)


def restated_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the amounts each republication restated, with trip counts and net change."""
    return union_datasets(Inputs(spark, data_dir).all_trips(), sum_restatements)
