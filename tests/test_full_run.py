"""End-to-end pipeline tests: full refreshes, retries, failures and restarts."""

from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.builders import column, dimensions, trips
from tripmart.jobs.full_run import RunLog, run_datasets
from tripmart.jobs.restart_drill import RunInterrupted, stop_run
from tripmart.jobs.warehouse import SCRATCH_DATABASE, STEPS, Warehouse
from tripmart.plans.datasets import FHVHV, GREEN
from tripmart.scratch import create_scratch_folder
from tripmart.sinks.tables import TableOwnershipError
from tripmart.sources.dimensions import DimensionFiles

RUN_DATE = date(2023, 7, 4)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse.below(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def run(spark, tmp_path, warehouse):
    """Return a runner that loads one valid FHVHV trip and one green trip per passenger count."""
    dimension_files = DimensionFiles.export(dimensions(spark), str(tmp_path))
    raw_paths = {GREEN: str(tmp_path / "green"), FHVHV: str(tmp_path / "fhvhv")}
    trips(spark, FHVHV, {}).write.parquet(raw_paths[FHVHV])

    def run_pipeline(
        *passenger_counts, run_date=RUN_DATE, dimension_files=dimension_files, **options
    ):
        green_df = trips(
            spark, GREEN, *({"passenger_count": count} for count in passenger_counts)
        )
        green_df.write.parquet(raw_paths[GREEN], mode="overwrite")
        run_datasets(warehouse, raw_paths, run_date, dimension_files, **options)

    return run_pipeline


def test_run_overwrites_stage_and_table_of_each_dataset(spark, warehouse, run):
    run(1.0, 2.0)
    run(3.0, 3.0)
    assert column(spark.table("FACT_GREEN_TRIP"), "PASSENGER_COUNT") == [3, 3]
    assert column(spark.table("FACT_FHVHV_TRIP"), "HVFHS_LICENSE_KEY") == ["2"]
    assert (spark.table("green_stage").count(), spark.table("fhvhv_stage").count()) == (
        2,
        1,
    )
    assert warehouse.landing.days(GREEN) == [RUN_DATE]


def test_failed_load_preserves_table_and_raw_input_without_blocking_other_dataset(
    spark, warehouse, run
):
    run(1.0)
    with pytest.raises(ExceptionGroup) as exc_info:
        run(2.0, 1e39)
    (error,) = exc_info.value.exceptions
    assert "PASSENGER_COUNT must be" in str(error)
    assert column(spark.table("FACT_GREEN_TRIP"), "PASSENGER_COUNT") == [1]
    assert warehouse.step_outputs(GREEN, RUN_DATE)["land"].count() == 2
    run_log = RunLog(warehouse)
    assert (run_log.finished_in(GREEN, "load"), run_log.finished_in(FHVHV, "load")) == (
        None,
        1,
    )


def test_failed_run_can_be_rerun_on_corrected_input_without_resume(spark, run):
    with pytest.raises(ExceptionGroup):
        run(1e39)
    run(5.0, resume=False)
    assert column(spark.table("FACT_GREEN_TRIP"), "PASSENGER_COUNT") == [5]


def test_null_typed_raw_column_loads_as_null(spark, tmp_path, warehouse):
    raw_table = (
        trips(spark, GREEN, {})
        .drop("ehail_fee", "source_month", "ingest_date")
        .toArrow()
    )
    raw_path = str(tmp_path / "raw.parquet")
    pq.write_table(raw_table.append_column("ehail_fee", pa.nulls(1)), raw_path)
    dimension_files = DimensionFiles.export(dimensions(spark), str(tmp_path))
    run_datasets(warehouse, {GREEN: raw_path}, RUN_DATE, dimension_files)
    assert column(spark.table("FACT_GREEN_TRIP"), "EHAIL_FEE") == [None]


def test_step_is_retried_after_transient_error(spark, run):
    transient_errors = [OSError("storage hiccup")]

    def fail_once(df):
        if transient_errors:
            raise transient_errors.pop()

    run(1.0, audits={GREEN: fail_once})
    assert not transient_errors
    assert spark.table("FACT_GREEN_TRIP").count() == 1


def test_restart_skips_completed_steps_and_ignores_uncommitted_output(
    spark, warehouse, run
):
    def list_step_files(dataset):
        outputs = warehouse.step_outputs(dataset, RUN_DATE)
        return [sorted(outputs[step].inputFiles()) for step in STEPS]

    with pytest.raises(RunInterrupted):
        run(1.0, audits={FHVHV: stop_run})
    assert spark.table("FACT_FHVHV_TRIP").count() == 0
    green_files = list_step_files(GREEN)
    fhvhv_files = list_step_files(FHVHV)

    run(1.0)
    assert list_step_files(GREEN) == green_files
    assert list_step_files(FHVHV)[:2] == fhvhv_files[:2]
    assert spark.table("FACT_FHVHV_TRIP").count() == 1
    assert [RunLog(warehouse).finished_in(FHVHV, step) for step in STEPS] == [1, 1, 2]


def test_interrupted_run_is_not_resumed_when_run_date_changes(spark, run):
    with pytest.raises(RunInterrupted):
        run(1.0, audits={FHVHV: stop_run})
    run(4.0, run_date=date(2023, 7, 5))
    assert column(spark.table("FACT_GREEN_TRIP"), "PASSENGER_COUNT") == [4]


def test_interrupted_run_is_not_resumed_when_dimension_files_change(
    spark, tmp_path, run
):
    incomplete_files = DimensionFiles.export(
        dimensions(spark, locations=(2,)), str(tmp_path / "short")
    )
    with pytest.raises(RunInterrupted):
        run(1.0, 2.0, dimension_files=incomplete_files, audits={GREEN: stop_run})
    run(1.0, 2.0)
    assert column(spark.table("FACT_GREEN_TRIP"), "PASSENGER_COUNT") == [1, 2]


def test_run_writes_requested_number_of_fact_files(warehouse, run):
    run(*[1.0] * 60, file_count=3)
    assert len(warehouse.step_outputs(GREEN, RUN_DATE)["transform"].inputFiles()) == 3


@pytest.fixture
def persistent_catalog(spark, monkeypatch):
    """Simulate a catalog shared with other sessions and drop any existing fact tables."""
    for module in ("tripmart.jobs.warehouse", "tripmart.sinks.tables"):
        monkeypatch.setattr(f"{module}.has_persistent_catalog", lambda session: True)
    for dataset in (GREEN, FHVHV):
        spark.sql(f"DROP TABLE IF EXISTS {dataset.table_name}")


def test_cannot_truncate_table_owned_by_another_warehouse(
    spark, tmp_path, run, persistent_catalog
):
    run(1.0)
    other_table = Warehouse.below(spark, str(tmp_path / "other")).table(GREEN)
    with pytest.raises(TableOwnershipError, match="FACT_GREEN_TRIP"):
        other_table.truncate()
    assert (spark.table("FACT_GREEN_TRIP").count(), other_table.version) == (1, 0)


def test_scratch_warehouse_uses_isolated_tables(spark, run, persistent_catalog):
    run(1.0)
    Warehouse.below(spark, create_scratch_folder(spark)).table(GREEN).truncate()
    assert spark.table("FACT_GREEN_TRIP").count() == 1
    assert spark.table(f"{SCRATCH_DATABASE}.FACT_GREEN_TRIP").count() == 0
