"""Load staged records into the typed warehouse tables.

Parsing dominates the cost of a load, so each load parses once and writes valid and invalid
records to separate folders in the same pass. The valid folder is then published as the table.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.jobs.warehouse import Warehouse
from tripmart.plans.datasets import DATASETS, FHVHV, GREEN, Dataset
from tripmart.schemas import create_literal_df, union_all
from tripmart.scratch import create_scratch_folder
from tripmart.session import map_concurrently
from tripmart.sinks.folders import overwrite_folder
from tripmart.sinks.tables import VersionedTable
from tripmart.sources.inputs import Inputs
from tripmart.staging.records import POSITION_COLUMNS, convert_records, select_records

_RUN_REPORT_COLUMNS = {
    "dataset": "string",
    "run_date": "date",
    "records": "bigint",
    "bad_records": "bigint",
    "outcome": "string",
    "table_rows": "bigint",
    "serving_run_date": "date",
}


def _sort_out(records: DataFrame, dataset: Dataset) -> DataFrame:
    """Convert records and add a ``loadable`` flag, keeping the payload only for invalid ones."""
    return convert_records(records, dataset).selectExpr(
        *dataset.table_columns,
        *POSITION_COLUMNS,
        "IF(faults IS NULL, NULL, payload) AS payload",
        "faults",
        "faults IS NULL AS loadable",
    )


def load_valid_records(
    records: DataFrame, dataset: Dataset, table: VersionedTable, quarantine_path: str
) -> None:
    """Overwrite the table with the records that convert successfully, and quarantine the rest.

    The quarantine holds each record's run, file, row number, payload and conversion errors.
    """
    version_folder = table.new_folder()
    written = overwrite_folder(
        _sort_out(records, dataset), version_folder, partition_by=["loadable"]
    )
    invalid_records = written.filter("NOT loadable").select(
        *POSITION_COLUMNS, "payload", "faults"
    )
    overwrite_folder(invalid_records, quarantine_path)
    table.publish(f"{version_folder}/loadable=true")


def full_refresh_per_run(
    records: DataFrame, dataset: Dataset, table: VersionedTable
) -> DataFrame:
    """Load each run as a full refresh in date order, and return one report row per run.

    A run with any invalid record is rejected, leaving the table unchanged.
    """
    version_folder = table.new_folder()
    written = overwrite_folder(
        _sort_out(records, dataset), version_folder, partition_by=["run_date"]
    )
    run_counts = (
        written.groupBy("run_date")
        .agg(F.count("*"), F.count_if(~F.col("loadable")))
        .collect()
    )

    table_rows = table.read().count() if table.folder else 0
    serving_run_iso = table.notes.get("run_date")
    report = []
    for run_date, record_count, invalid_count in sorted(run_counts):
        if not invalid_count:
            table_rows = record_count
            serving_run_iso = run_date.isoformat()
            table.publish(
                f"{version_folder}/run_date={serving_run_iso}", run_date=serving_run_iso
            )
        outcome = "refused" if invalid_count else "loaded"
        serving_run_date = serving_run_iso and date.fromisoformat(serving_run_iso)
        report.append(
            (
                dataset.name,
                run_date,
                record_count,
                invalid_count,
                outcome,
                table_rows,
                serving_run_date,
            )
        )
    return create_literal_df(table.spark, report, _RUN_REPORT_COLUMNS)


def _load_from_inputs(inputs: Inputs, dataset: Dataset, out_dir: str) -> DataFrame:
    table = Warehouse.below(inputs.spark, out_dir).table(dataset)
    records = select_records(inputs.staged_records, dataset)
    load_valid_records(
        records, dataset, table, f"{out_dir}/quarantine/{dataset.stage_name}"
    )
    return table.read()


def green_stage_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the staged green records by field name, quarantining invalid ones."""
    return _load_from_inputs(
        Inputs(spark, data_dir), GREEN, out_dir or create_scratch_folder(spark)
    )


def fhvhv_stage_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the staged for-hire records by field name, quarantining invalid ones."""
    return _load_from_inputs(
        Inputs(spark, data_dir), FHVHV, out_dir or create_scratch_folder(spark)
    )


def full_refresh_runs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply each table's staged runs in order, each as an atomic full refresh."""
    records = Inputs(spark, data_dir).staged_records
    warehouse = Warehouse.below(spark, out_dir or create_scratch_folder(spark))

    def refresh_table(dataset: Dataset) -> DataFrame:
        table = warehouse.table(dataset)
        return full_refresh_per_run(select_records(records, dataset), dataset, table)

    return union_all(map_concurrently(spark, refresh_table, DATASETS))
