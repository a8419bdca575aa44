"""Quality checks on source deliveries: duplicates, late-arriving trips and feed gaps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.times import month_of
from tripmart.operators.timelines import find_gaps
from tripmart.plans.datasets import DELIVERY_COLUMNS, FHVHV, ROUTE_COLUMNS, Dataset
from tripmart.plans.deliveries import count_trips_by_delivery, select_deliveries
from tripmart.plans.facts import union_datasets
from tripmart.scratch import create_scratch_folder
from tripmart.sinks.folders import overwrite_folder
from tripmart.sources.code_lists import HAS_KNOWN_LICENSE
from tripmart.sources.inputs import Inputs

MIN_GAP_SECONDS = 3600


def deduplicate_trips(trips: DataFrame, dataset: Dataset) -> DataFrame:
    """Keep each trip's earliest ingested row, with counts of its ``copies`` and ``deliveries``.

    Rows are duplicates if they match on all non-delivery columns. Map-side aggregation keeps a
    heavily duplicated trip from skewing the shuffle. Distinct deliveries are counted with a bitmap,
    because collecting a set would need a sort and a distinct count would need two shuffles.
    """
    indexed_deliveries = [
        (*delivery, i) for i, delivery in enumerate(count_trips_by_delivery(trips))
    ]
    bit_count_exprs = (
        f"bit_count(bit_or(IF(delivery DIV 64 = {word_index}, shiftleft(1L, delivery % 64), 0)))"
        for word_index in range(len(indexed_deliveries) // 64 + 1)
    )
    return (
        select_deliveries(trips, indexed_deliveries, {"delivery": "int"})
        .groupBy(*dataset.trip_columns)
        .agg(
            *(F.min_by(name, "delivery").alias(name) for name in DELIVERY_COLUMNS),
            F.count("*").alias("copies"),
            F.expr(f"bigint({' + '.join(bit_count_exprs)}) AS deliveries"),
        )
    )


def count_by_lateness(trips: DataFrame, dataset: Dataset) -> DataFrame:
    """Count trips by source month and actual pickup month."""
    by_month = trips.groupBy(
        "source_month", month_of(dataset.pickup_time).alias("pickup_month")
    )
    return by_month.count().selectExpr(
        "source_month",
        "pickup_month",
        """(year(source_month) - year(pickup_month)) * 12
            + month(source_month) - month(pickup_month) AS months_late""",
        "count AS trips",
        "count / sum(count) OVER (PARTITION BY source_month) AS trip_share",
    )


def find_feed_gaps(
    trips: DataFrame, min_gap_seconds: float = MIN_GAP_SECONDS
) -> DataFrame:
    """Find periods with no pickups for each known for-hire operator.

    Trips outside their source month are excluded so bad timestamps do not create multi-year gaps.
    """
    in_source_month = month_of("pickup_datetime") == F.trunc("source_month", "month")
    pickups = trips.filter(HAS_KNOWN_LICENSE).filter(in_source_month)
    return find_gaps(pickups, "hvfhs_license_num", "pickup_datetime", min_gap_seconds)


def repeated_trips(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the deduplicated raw for-hire trips, and return those that had duplicates."""
    deduplicated = deduplicate_trips(Inputs(spark, data_dir).trips(FHVHV), FHVHV)
    output_df = overwrite_folder(
        deduplicated, f"{out_dir or create_scratch_folder(spark)}/fhvhv_trips_once"
    )
    return output_df.filter("copies > 1").selectExpr(
        "hvfhs_license_num",
        "pickup_datetime",
        "dropoff_datetime",
        *ROUTE_COLUMNS,
        "base_passenger_fare",
        "copies",
        "deliveries",
        "ingest_date AS first_ingest_date",
    )


def late_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many trips in each month's files belong to other months."""
    return union_datasets(Inputs(spark, data_dir).all_trips(), count_by_lateness)


def feed_gaps(
    spark: SparkSession, data_dir: str, min_gap_seconds: float = MIN_GAP_SECONDS
) -> DataFrame:
    """Report gaps in each operator's pickups longer than ``min_gap_seconds`` (default one hour)."""
    return find_feed_gaps(Inputs(spark, data_dir).trips(FHVHV), min_gap_seconds)
