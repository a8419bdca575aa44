"""Warehouse storage layout and the land, transform and load steps."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tripmart.plans.datasets import Dataset
from tripmart.plans.facts import build_fact, conform_to_table_schema
from tripmart.schemas import to_ddl
from tripmart.scratch import is_scratch_path
from tripmart.sinks.folders import overwrite_folder
from tripmart.sinks.tables import VersionedTable, has_persistent_catalog
from tripmart.sources.dimensions import Dimensions
from tripmart.sources.landing import LandingZone
from tripmart.sources.raw_files import read_raw
from tripmart.sources.stage import FILE_PATTERN, create_stage

STEPS = ("land", "transform", "load")
SCRATCH_DATABASE = "tripmart_scratch"


@dataclass(frozen=True)
class Warehouse:
    """Storage locations for the landing zone, fact output and typed tables.

    Tables are registered in the catalog under ``database``, which defaults to the current one.
    Every step is idempotent: it overwrites its own output and does not modify its input.
    """

    spark: SparkSession
    landing_dir: str
    output_dir: str
    table_dir: str
    database: str | None = None

    @classmethod
    def below(
        cls, spark: SparkSession, root: str, database: str | None = None
    ) -> "Warehouse":
        """Create a warehouse with all three directories under ``root``.

        A run in a scratch directory must not replace production tables in a persistent catalog,
        so in that case its tables default to a separate database.
        """
        if not database and is_scratch_path(root) and has_persistent_catalog(spark):
            database = SCRATCH_DATABASE
        return cls(
            spark, f"{root}/landing", f"{root}/output", f"{root}/tables", database
        )

    @property
    def landing(self) -> LandingZone:
        """The landing zone."""
        return LandingZone(self.spark, self.landing_dir)

    def fact_folder(self, dataset: Dataset) -> str:
        """Return a dataset's fact output directory."""
        return f"{self.output_dir}/{dataset.output_folder}"

    def table(self, dataset: Dataset) -> VersionedTable:
        """Open a dataset's typed table."""
        name = (
            f"{self.database}.{dataset.table_name}"
            if self.database
            else dataset.table_name
        )
        root = f"{self.table_dir}/{dataset.table_name}"
        return VersionedTable(self.spark, root, dataset.table_columns, name)

    def land(self, dataset: Dataset, raw_path: str, run_date: date) -> None:
        """Copy the raw trips into the landing partition for ``run_date``."""
        self.landing.land(read_raw(self.spark, raw_path), dataset, run_date)

    def transform(
        self,
        dataset: Dataset,
        run_date: date,
        dimensions: Dimensions,
        file_count: int | None = None,
    ) -> None:
        """Build the fact from the trips landed on ``run_date``.

        Writes ``file_count`` evenly sized files or, if unset, one file per input split.
        """
        trips = read_raw(self.spark, self.landing.folder(dataset, run_date))
        fact = build_fact(trips, dataset, dimensions)
        fact = fact.repartition(file_count) if file_count else fact
        overwrite_folder(fact, self.fact_folder(dataset))

    def load(
        self,
        dataset: Dataset,
        pattern: str = FILE_PATTERN,
        audit: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Stage the fact directory and atomically overwrite the table with its rows."""
        stage = create_stage(
            self.spark, dataset.stage_name, self.fact_folder(dataset), pattern
        )
        self.table(dataset).replace(conform_to_table_schema(stage, dataset), audit)

    def step_outputs(self, dataset: Dataset, run_date: date) -> dict[str, DataFrame]:
        """Read the persisted output of each step, keyed by step name."""
        raw_reader = self.spark.read.schema(to_ddl(dataset.raw_columns))
        fact_reader = self.spark.read.schema(to_ddl(dataset.fact_columns))
        return {
            "land": raw_reader.parquet(self.landing.folder(dataset, run_date)),
            "transform": fact_reader.parquet(self.fact_folder(dataset)),
            "load": self.table(dataset).read(),
        }
