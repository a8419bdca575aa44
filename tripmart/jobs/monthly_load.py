"""Load a fact table incrementally by month, avoiding a full rebuild."""

from pyspark.sql import DataFrame, SparkSession

from tripmart import files
from tripmart.plans.datasets import DELIVERY_COLUMNS, FHVHV, Dataset
from tripmart.plans.deliveries import (
    Delivery,
    count_trips_by_delivery,
    select_deliveries,
)
from tripmart.plans.facts import build_fact
from tripmart.schemas import conform_to_schema
from tripmart.scratch import create_scratch_folder
from tripmart.sinks.tables import PartitionedTable
from tripmart.sources.dimensions import Dimensions
from tripmart.sources.inputs import Inputs

_DELIVERY_COLUMNS = {"SOURCE_MONTH": "date", "INGEST_DATE": "date"}


class MonthlyFact:
    """A fact table that holds the latest delivery for each source month."""

    def __init__(self, spark: SparkSession, root: str, dataset: Dataset) -> None:
        self.dataset = dataset
        columns = {**dataset.fact_columns, **_DELIVERY_COLUMNS}
        self.table = PartitionedTable(spark, root, columns, divided_by="SOURCE_MONTH")

    @property
    def applied(self) -> dict[str, str]:
        """The ingest date of the currently loaded delivery for each source month."""
        return self.table.notes.get("applied", {})

    def apply(self, trips: DataFrame, dimensions: Dimensions) -> list[Delivery]:
        """Apply the pending deliveries in ``trips`` in ingest order and return them.

        Each delivery overwrites its month's partition, even if it yields no rows, and is recorded
        in the same commit. Deliveries no newer than the one loaded for their month are skipped.
        The rest are transformed in a single pass, so publishing each only updates metadata.
        """
        pending = [
            delivery
            for delivery in count_trips_by_delivery(trips)
            if delivery.ingest_date > self.applied.get(delivery.source_month, "")
        ]
        if not pending:
            return []

        fact = build_fact(
            select_deliveries(trips, pending),
            self.dataset,
            dimensions,
            carry=DELIVERY_COLUMNS,
        )
        staging_path = self.table.new_folder()
        conform_to_schema(fact, self.table.columns).write.parquet(
            staging_path, partitionBy=list(_DELIVERY_COLUMNS)
        )

        for ingest_date, month in pending:
            month_path = f"{staging_path}/SOURCE_MONTH={month}"
            partition_paths = files.list_partition_folders(
                self.table.spark, month_path, "INGEST_DATE"
            )
            self.table.publish(
                {month: partition_paths.get(ingest_date)},
                applied={**self.applied, month: ingest_date},
            )
        return pending


def monthly_incremental_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load each new or republished for-hire file, overwriting only its month's partition."""
    inputs = Inputs(spark, data_dir)
    root = f"{out_dir or create_scratch_folder(spark)}/fhvhv_trip_by_source_month"
    fact = MonthlyFact(spark, root, FHVHV)
    fact.apply(inputs.trips(FHVHV), inputs.dimensions)
    return fact.table.read()
