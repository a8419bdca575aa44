"""Job input tables, each stored as a Parquet file or folder in a common data directory."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession

from tripmart.plans.datasets import DATASETS, Dataset
from tripmart.plans.facts import build_fact
from tripmart.schemas import Columns, to_ddl, widen_to_schema
from tripmart.sources.dimensions import CALENDAR_COLUMNS, ZONE_COLUMNS, Dimensions
from tripmart.sources.raw_files import read_raw

STAGED_RECORD_COLUMNS = {
    "file_path": "string",
    "row_no": "bigint",
    "run_date": "date",
    "payload": "string",
}
ZONE_CHANGE_COLUMNS = {
    "change_id": "bigint",
    "locationid": "bigint",
    "effective_date": "date",
    "borough": "string",
    "zone_name": "string",
    "service_zone": "string",
}


@dataclass(frozen=True)
class Inputs:
    """Lazy readers for the tables in ``data_dir``."""

    spark: SparkSession
    data_dir: str

    def path(self, table: str) -> str:
        """Return the path of an input table."""
        return f"{self.data_dir}/{table}.parquet"

    def _read(self, table: str, columns: Columns) -> DataFrame:
        return self.spark.read.schema(to_ddl(columns)).parquet(self.path(table))

    def trips(self, dataset: Dataset, **extra_columns: Column) -> DataFrame:
        """Read a dataset's raw trips from all deliveries, allowing for schema drift between files.

        ``extra_columns`` are additional integer columns, passed through to :func:`read_raw`.
        """
        raw_df = read_raw(self.spark, self.path(dataset.raw_table), **extra_columns)
        return widen_to_schema(
            raw_df, {**dataset.raw_columns, **dict.fromkeys(extra_columns, "bigint")}
        )

    def all_trips(self) -> dict[Dataset, DataFrame]:
        """Read the raw trips of every dataset."""
        return {dataset: self.trips(dataset) for dataset in DATASETS}

    def fact(self, dataset: Dataset) -> DataFrame:
        """Build a dataset's fact table lazily, so a report reads only the columns it needs."""
        return build_fact(self.trips(dataset), dataset, self.dimensions)

    def all_facts(self) -> dict[Dataset, DataFrame]:
        """Build the fact table of every dataset."""
        return {dataset: self.fact(dataset) for dataset in DATASETS}

    @cached_property
    def zones(self) -> DataFrame:
        """The zone dimension."""
        return self._read("taxi_zone_dim", ZONE_COLUMNS)

    @cached_property
    def calendar(self) -> DataFrame:
        """The date dimension."""
        return self._read("date_dim", CALENDAR_COLUMNS)

    @cached_property
    def dimensions(self) -> Dimensions:
        """All seven dimensions."""
        return Dimensions(self.zones, self.calendar)

    @cached_property
    def zone_changes(self) -> DataFrame:
        """Change records that have not yet been applied to the zone dimension."""
        return self._read("zone_changes", ZONE_CHANGE_COLUMNS)

    @cached_property
    def staged_records(self) -> DataFrame:
        """Records that load runs staged from the output folders, with JSON string payloads."""
        return self._read("staged_records", STAGED_RECORD_COLUMNS)
