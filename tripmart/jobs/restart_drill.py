"""Recovery drill that interrupts a full run between write and publish, then resumes it."""

from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.jobs.full_run import RunLog, run_datasets
from tripmart.jobs.warehouse import Warehouse
from tripmart.plans.datasets import DATASETS, FHVHV
from tripmart.schemas import union_all
from tripmart.scratch import create_scratch_folder
from tripmart.sources.dimensions import DimensionFiles
from tripmart.sources.inputs import Inputs


class RunInterrupted(BaseException):
    """A simulated interrupt. It does not count as a step failure, so nothing is retried."""


def stop_run(unpublished_rows: DataFrame) -> None:
    """Interrupt the run from the audit hook, after rows are written but before publishing."""
    raise RunInterrupted


def build_step_report(warehouse: Warehouse, run_date: date) -> DataFrame:
    """Report each step's output row count and the attempt that completed it, per dataset."""
    run_log = RunLog(warehouse)
    return union_all(
        output_df.select(
            F.lit(dataset.name).alias("dataset"),
            F.lit(step).alias("step_name"),
            F.count("*").alias("rows_out"),
            F.lit(run_log.finished_in(dataset, step)).alias("finished_in_run"),
        )
        for dataset in DATASETS
        for step, output_df in warehouse.step_outputs(dataset, run_date).items()
    )


def restart_after_stop(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Interrupt the for-hire load, resume from the run log, and report on every step."""
    inputs = Inputs(spark, data_dir)
    today = date.today()
    root = f"{out_dir or create_scratch_folder(spark)}/restart_drill"
    warehouse = Warehouse.below(spark, root)
    raw_paths = {dataset: inputs.path(dataset.raw_table) for dataset in DATASETS}
    dimension_files = DimensionFiles.export(inputs.dimensions, root)

    with suppress(RunInterrupted):
        run_datasets(
            warehouse, raw_paths, today, dimension_files, audits={FHVHV: stop_run}
        )
    run_datasets(warehouse, raw_paths, today, dimension_files)
    return build_step_report(warehouse, today)
