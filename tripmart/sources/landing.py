"""The landing zone, which stores raw trips unmodified, partitioned by dataset and day."""

import math
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart import files
from tripmart.plans.datasets import Dataset
from tripmart.schemas import to_ddl
from tripmart.sinks.folders import overwrite_folder, overwrite_partitions

_DAY_PARTITION_COLUMN = "landing_day"
_MIN_ROWS_PER_FILE = 10_000


@dataclass(frozen=True)
class LandingZone:
    """Raw trips in ``root/dataset=NAME/landing_day=DAY``. A rerun overwrites only its partitions."""

    spark: SparkSession
    root: str

    def _dataset_folder(self, dataset: Dataset) -> str:
        return f"{self.root}/dataset={dataset.name}"

    def folder(self, dataset: Dataset, day: date) -> str:
        """Return the dataset's partition folder for ``day``."""
        return (
            f"{self._dataset_folder(dataset)}/{_DAY_PARTITION_COLUMN}={day.isoformat()}"
        )

    def days(self, dataset: Dataset) -> list[date]:
        """List the dataset's landing days in ascending order, using only partition folder names."""
        folders = files.list_partition_folders(
            self.spark, self._dataset_folder(dataset), _DAY_PARTITION_COLUMN
        )
        return sorted(map(date.fromisoformat, folders))

    def land(self, trips_df: DataFrame, dataset: Dataset, day: date) -> None:
        """Overwrite the partition for ``day`` with ``trips_df``.

        Source files often have too few row groups to be read in parallel. Writing one file
        per core lets downstream steps use all cores.
        """
        rows_per_core = math.ceil(
            trips_df.count() / self.spark.sparkContext.defaultParallelism
        )
        max_rows = max(rows_per_core, _MIN_ROWS_PER_FILE)
        overwrite_folder(
            trips_df, self.folder(dataset, day), maxRecordsPerFile=max_rows
        )

    def land_deliveries(self, trips_df: DataFrame, dataset: Dataset) -> None:
        """Write each trip to the partition for its ``ingest_date``, in a single pass for all days."""
        landing_df = trips_df.withColumn(_DAY_PARTITION_COLUMN, F.col("ingest_date"))
        overwrite_partitions(
            landing_df, self._dataset_folder(dataset), _DAY_PARTITION_COLUMN
        )

    def read_newest(self, dataset: Dataset) -> DataFrame:
        """Read the latest landing partition, if any, without scanning the others."""
        latest_paths = [self.folder(dataset, day) for day in self.days(dataset)[-1:]]
        return self.spark.read.schema(to_ddl(dataset.raw_columns)).parquet(
            *latest_paths
        )
