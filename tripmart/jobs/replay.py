"""Reprocess rejected trips after the dimensions have been corrected."""

from pyspark.sql import DataFrame, SparkSession

from tripmart.dimensions.zone_edits import apply_zone_changes
from tripmart.plans.datasets import GREEN, Dataset
from tripmart.plans.facts import build_fact, find_rejected_trips
from tripmart.scratch import materialize, create_scratch_folder
from tripmart.session import run_concurrently
from tripmart.sinks.tables import PartitionedTable, VersionedTable
from tripmart.sources.dimensions import Dimensions
from tripmart.sources.inputs import Inputs


class ReplayableFact:
    """A fact table with a quarantine table for rejected raw trips.

    The fact has an initial partition, ``first``, plus one per replay, named after the quarantine
    version it read. Rerunning an interrupted replay therefore overwrites the same partition.
    """

    def __init__(self, spark: SparkSession, root: str, dataset: Dataset) -> None:
        self.dataset = dataset
        fact_columns = {**dataset.fact_columns, "part": "string"}
        self.fact = PartitionedTable(
            spark, f"{root}/fact", fact_columns, divided_by="part"
        )
        quarantine_columns = {**dataset.raw_columns, "reason": "string"}
        self.quarantine = VersionedTable(
            spark, f"{root}/quarantine", quarantine_columns
        )

    def read(self) -> DataFrame:
        """Return all published fact rows."""
        return self.fact.read().drop("part")

    def build(self, trips: DataFrame, dimensions: Dimensions) -> None:
        """Rebuild the fact and quarantine tables from scratch."""
        fact_path, rejects_path = self._sort_out(trips, dimensions, "first")
        # A crash between the two commits must not leave stale rejects alongside the new fact.
        self.quarantine.truncate()
        self.fact.publish({**dict.fromkeys(self.fact.folders), "first": fact_path})
        self.quarantine.publish(rejects_path)

    def replay(self, dimensions: Dimensions) -> DataFrame:
        """Move quarantined trips that are now valid into the fact, and return their fact rows."""
        part = f"replay_{self.quarantine.version}"
        fact_path, rejects_path = self._sort_out(
            self.quarantine.read().drop("reason"), dimensions, part
        )
        self.fact.publish({part: fact_path})
        self.quarantine.publish(rejects_path)
        return self.fact.read([part]).drop("part")

    def _sort_out(
        self, trips: DataFrame, dimensions: Dimensions, part: str
    ) -> list[str]:
        """Write the fact rows and rejected trips without publishing, and return their paths."""
        fact = build_fact(trips, self.dataset, dimensions)
        rejected_trips = find_rejected_trips(trips, self.dataset, dimensions)
        return run_concurrently(
            trips.sparkSession,
            lambda: self.fact.write_partition(fact, part),
            lambda: self.quarantine.write(rejected_trips),
        )


def reject_replay(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Recover quarantined green trips whose locations are added by the pending zone changes."""
    inputs = Inputs(spark, data_dir)
    fact = ReplayableFact(
        spark, f"{out_dir or create_scratch_folder(spark)}/green_replay", GREEN
    )
    _, updated_zones = run_concurrently(
        spark,
        lambda: fact.build(inputs.trips(GREEN), inputs.dimensions),
        lambda: materialize(apply_zone_changes(inputs.zones, inputs.zone_changes)),
    )
    return fact.replay(Dimensions(updated_zones, inputs.calendar))
