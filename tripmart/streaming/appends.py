"""Streams that append trips to a Parquet folder with exactly-once semantics."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripmart import files
from tripmart.functions.times import day_of
from tripmart.operators.broadcast import broadcast_if_few_rows
from tripmart.plans.datasets import GREEN, Dataset
from tripmart.plans.facts import build_fact
from tripmart.schemas import to_ddl
from tripmart.scratch import materialize, create_scratch_folder
from tripmart.sinks.folders import overwrite_partitions
from tripmart.sources.dimensions import Dimensions
from tripmart.sources.inputs import Inputs
from tripmart.streaming.arrivals import start, stream_trips


def start_fact_stream(
    trips: DataFrame,
    dataset: Dataset,
    dimensions: Dimensions,
    folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append fact rows for streamed trips to ``folder``, using the batch job's transformations."""
    fact = build_fact(trips, dataset, dimensions)
    writer = fact.writeStream.format("parquet").option("path", folder)
    return start(writer, f"{folder}/_checkpoint", interval)


class DeduplicatingTripSink:
    """A Parquet sink that writes each distinct trip once, however late a duplicate arrives.

    The output folder serves as the deduplication state. Spark's stateful deduplication would keep
    a second copy of all trips indefinitely and shuffle every duplicate of a trip to one task.
    Instead, each batch is first deduplicated on its own. Only the pickup day partitions it touches
    are read, and only stored trips whose hash matches one in the batch are compared in full.
    """

    def __init__(self, spark: SparkSession, dataset: Dataset, folder: str) -> None:
        self.spark = spark
        self.dataset = dataset
        self.folder = folder
        files.make_folder(spark, folder)

    def _scan(self, *folders: str) -> DataFrame:
        trip_schema = {
            name: self.dataset.raw_columns[name] for name in self.dataset.trip_columns
        }
        reader = self.spark.read.schema(
            to_ddl({**trip_schema, "pickup_day": "string", "batch": "bigint"})
        )
        return reader.option("basePath", self.folder).parquet(*folders)

    def read(self) -> DataFrame:
        """Return all trips written so far."""
        return self._scan(self.folder).select(*self.dataset.trip_columns)

    def _day(self) -> Column:
        return F.coalesce(
            day_of(self.dataset.pickup_time).cast("string"), F.lit("unknown")
        )

    def lookalikes(self, incoming_trips: DataFrame, batch_id: int) -> DataFrame:
        """Return candidate duplicates from earlier batches, matched on pickup day and row hash."""
        partition_folders = files.list_partition_folders(
            self.spark, self.folder, "pickup_day"
        )
        counts_by_day = dict(incoming_trips.groupBy(self._day()).count().collect())
        existing_trips = self._scan(
            *(
                partition_folders[day]
                for day in counts_by_day
                if day in partition_folders
            )
        )
        row_hash = F.xxhash64(*self.dataset.trip_columns)
        incoming_hashes = broadcast_if_few_rows(
            incoming_trips.select(row_hash.alias("wanted")), sum(counts_by_day.values())
        )
        candidates = existing_trips.join(
            incoming_hashes, row_hash == F.col("wanted"), "left_semi"
        )
        return candidates.filter(F.col("batch") < batch_id)

    def add_batch(self, trips: DataFrame, batch_id: int) -> None:
        """Append trips not seen before. Replaying a batch overwrites its own partitions."""
        new_trips = trips.select(*self.dataset.trip_columns).distinct()
        if batch_id:
            new_trips = materialize(new_trips)
            candidates = self.lookalikes(new_trips, batch_id)
            is_duplicate = [
                new_trips[name].eqNullSafe(candidates[name])
                for name in new_trips.columns
            ]
            new_trips = new_trips.join(candidates, is_duplicate, "left_anti")
        with_partition_columns = new_trips.withColumns(
            {"pickup_day": self._day(), "batch": F.lit(batch_id)}
        )
        rebalanced = with_partition_columns.hint("rebalance", "pickup_day")
        overwrite_partitions(rebalanced, self.folder, "pickup_day", "batch")

    def start(self, trips: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start a streaming query that writes trips to this sink."""
        writer = trips.writeStream.foreachBatch(self.add_batch)
        return start(writer, f"{self.folder}/_checkpoint", interval)


def stream_green_fact(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream all available raw files into the green fact table and return its rows."""
    inputs = Inputs(spark, data_dir)
    trips = stream_trips(spark, GREEN, inputs.path(GREEN.raw_table))
    folder = f"{out_dir or create_scratch_folder(spark)}/green_trip_streamed"
    start_fact_stream(trips, GREEN, inputs.dimensions, folder).awaitTermination()
    return spark.read.schema(to_ddl(GREEN.fact_columns)).parquet(folder)


def stream_distinct_trips(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate green trips from a stream with redelivered files and rows."""
    trips = stream_trips(spark, GREEN, Inputs(spark, data_dir).path(GREEN.raw_table))
    sink = DeduplicatingTripSink(
        spark, GREEN, f"{out_dir or create_scratch_folder(spark)}/green_trips_once"
    )
    sink.start(trips).awaitTermination()
    return sink.read()
