"""Streaming aggregations that update a stored table after every micro-batch."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripmart.functions.numbers import round_to_cents, finite_or_null, money_sum
from tripmart.functions.times import day_of, month_of
from tripmart.operators.lookups import count_matches, first_failed_lookup
from tripmart.plans.datasets import DELIVERY_COLUMNS, FHVHV, GREEN, Dataset
from tripmart.scratch import materialize, create_scratch_folder
from tripmart.sinks.tables import PartitionedTable, VersionedTable
from tripmart.sources.dimensions import Dimensions
from tripmart.sources.inputs import Inputs
from tripmart.streaming.arrivals import start, stream_trips

# A delivery raises an alert if more than 1 in N of its trips would be rejected.
REJECT_TOLERANCE_DENOMINATOR = 20

DAILY_TOTAL_COLUMNS = {
    "source_month": "date",
    "pickup_date": "date",
    "ingest_date": "date",
    "trips": "bigint",
    "total": "double",
}
REJECT_STATUS_COLUMNS = {
    "source_month": "date",
    "ingest_date": "date",
    "trips": "bigint",
    "rejected": "bigint",
    "rejected_share": "double",
    "alert": "boolean",
}
_HOURLY_COLUMNS = {
    "pulocationid": "bigint",
    "hour_start": "timestamp_ntz",
    "trips": "bigint",
    "fare": "double",
    "pickup_month": "date",
}


def _start_full_refresh_stream(
    totals: DataFrame,
    table: VersionedTable,
    interval: str | None,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamingQuery:
    """Idempotently overwrite the table with the running aggregate after each batch.

    This suits aggregates with a few rows per delivery, regardless of the number of trips.
    """
    writer = totals.writeStream.outputMode("complete")
    writer = writer.foreachBatch(lambda df, _: table.replace(transform(df)))
    return start(writer, f"{table.root}/_checkpoint", interval)


def start_daily_totals(
    green_trips: DataFrame, table: VersionedTable, interval: str | None = None
) -> StreamingQuery:
    """Maintain daily totals for each month's latest delivery, regardless of file arrival order."""
    pickup_date = day_of(GREEN.pickup_time).alias("pickup_date")
    totals = green_trips.groupBy(*DELIVERY_COLUMNS, pickup_date).agg(
        F.count("*").alias("trips"), money_sum("total_amount").alias("total")
    )

    def filter_latest_delivery(df: DataFrame) -> DataFrame:
        latest_ingest_date = F.max("ingest_date").over(
            Window.partitionBy("source_month")
        )
        return df.withColumn("latest", latest_ingest_date).filter(
            "ingest_date = latest"
        )

    return _start_full_refresh_stream(totals, table, interval, filter_latest_delivery)


def start_reject_monitor(
    trips: DataFrame,
    dataset: Dataset,
    dimensions: Dimensions,
    table: VersionedTable,
    interval: str | None = None,
) -> StreamingQuery:
    """Track the share of each delivery's trips that fail a required lookup, with an alert flag."""
    required_lookups = dataset.required_lookups
    status = (
        count_matches(trips, required_lookups, dimensions)
        .groupBy(*DELIVERY_COLUMNS)
        .agg(
            F.count("*").alias("trips"),
            F.count(first_failed_lookup(required_lookups)).alias("rejected"),
        )
        .selectExpr(
            "*",
            "rejected / trips AS rejected_share",
            f"rejected * {REJECT_TOLERANCE_DENOMINATOR} > trips AS alert",
        )
    )
    return _start_full_refresh_stream(status, table, interval)


class HourlyDemand:
    """Pickups and fares per location and hour, partitioned by month.

    Late data can update any hour, so Spark's state store could never evict one. Instead, each batch
    is merged into the affected month partitions, and its batch ID is recorded in the same commit.
    """

    def __init__(self, spark: SparkSession, dataset: Dataset, root: str) -> None:
        self.dataset = dataset
        self.table = PartitionedTable(
            spark, root, _HOURLY_COLUMNS, divided_by="pickup_month"
        )

    def read(self) -> DataFrame:
        """Return the current totals. Fares are rounded on read, so batching cannot affect them."""
        return (
            self.table.read()
            .drop("pickup_month")
            .withColumn("fare", round_to_cents(F.col("fare")))
        )

    def _add_batch(self, pickups: DataFrame, batch_id: int) -> None:
        """Merge pickups into the hourly totals, skipping batches that are already committed."""
        if batch_id <= self.table.notes.get("batch_id", -1):
            return
        totals = self._totals(pickups)
        if self.table.folders:
            totals = materialize(totals)
            affected_months = (
                totals.selectExpr("string(pickup_month)").distinct().collect()
            )
            existing_totals = self.table.read(month for (month,) in affected_months)
            totals = self._totals(totals.unionByName(existing_totals))
        self.table.replace(totals, batch_id=batch_id)

    @staticmethod
    def _totals(pickups: DataFrame) -> DataFrame:
        totals = pickups.groupBy("pulocationid", "hour_start").agg(
            F.sum("trips").alias("trips"), F.sum("fare").alias("fare")
        )
        return totals.withColumn("pickup_month", month_of("hour_start"))

    def start(self, trips: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start a streaming query that updates the hourly totals from trips."""
        # Select columns on the stream, as column pruning inside a batch does not reach the scan.
        pickups = trips.dropna(
            subset=["pulocationid", self.dataset.pickup_time]
        ).select(
            "pulocationid",
            F.window(self.dataset.pickup_time, "1 hour").start.alias("hour_start"),
            F.lit(1).alias("trips"),
            finite_or_null(self.dataset.fare).alias("fare"),
        )
        writer = pickups.writeStream.foreachBatch(self._add_batch)
        return start(writer, f"{self.table.root}/_checkpoint", interval)


def stream_latest_delivery(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain daily green totals from a stream, replacing a month's totals when republished."""
    trips = stream_trips(spark, GREEN, Inputs(spark, data_dir).path(GREEN.raw_table))
    root = f"{out_dir or create_scratch_folder(spark)}/green_daily_totals"
    table = VersionedTable(spark, root, DAILY_TOTAL_COLUMNS)
    start_daily_totals(trips, table).awaitTermination()
    return table.read()


def stream_reject_monitor(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Monitor the share of for-hire trips in each delivery that the fact build would reject."""
    inputs = Inputs(spark, data_dir)
    trips = stream_trips(spark, FHVHV, inputs.path(FHVHV.raw_table))
    root = f"{out_dir or create_scratch_folder(spark)}/fhvhv_reject_status"
    table = VersionedTable(spark, root, REJECT_STATUS_COLUMNS)
    start_reject_monitor(trips, FHVHV, inputs.dimensions, table).awaitTermination()
    return table.read()


def stream_zone_hourly_demand(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain hourly for-hire pickups and fares per location, including late-arriving trips."""
    trips = stream_trips(spark, FHVHV, Inputs(spark, data_dir).path(FHVHV.raw_table))
    demand = HourlyDemand(
        spark, FHVHV, f"{out_dir or create_scratch_folder(spark)}/fhvhv_hourly_demand"
    )
    demand.start(trips).awaitTermination()
    return demand.read()
