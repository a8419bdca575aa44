"""Resumable end-to-end pipeline that loads each dataset from raw files into its typed table."""

import logging
from collections.abc import Callable, Iterable, Mapping
from dataclasses import asdict
from datetime import date
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.jobs.warehouse import STEPS, Warehouse
from tripmart.plans.datasets import DATASETS, FHVHV, GREEN, Dataset
from tripmart.schemas import union_all
from tripmart.scratch import create_scratch_folder
from tripmart.session import map_concurrently
from tripmart.sinks.journal import CommitLog
from tripmart.sources.dimensions import DimensionFiles
from tripmart.sources.inputs import Inputs

logger = logging.getLogger(__name__)


class RunLog:
    """Persistent log of the steps completed in the warehouse's latest run."""

    def __init__(self, warehouse: Warehouse) -> None:
        self._journal = CommitLog(warehouse.spark, f"{warehouse.table_dir}/_runs")
        self._lock = Lock()

    def begin(
        self,
        raw_paths: Mapping[Dataset, str],
        run_date: date,
        resume: bool,
        **settings: object,
    ) -> None:
        """Start a run, or ``resume`` the latest if it is incomplete and had the same arguments."""
        sources = {dataset.name: path for dataset, path in raw_paths.items()}
        request = {"run_date": run_date.isoformat(), "raw_paths": sources, **settings}
        last_run = self._journal.state
        is_same_request = last_run.get("request") == request
        if (
            resume
            and is_same_request
            and len(last_run["finished"]) < len(sources) * len(STEPS)
        ):
            self._journal.record(**{**last_run, "attempt": last_run["attempt"] + 1})
        else:
            self._journal.record(request=request, attempt=1, finished={})

    def finished_in(self, dataset: Dataset, step: str) -> int | None:
        """Return the 1-based attempt in which a step finished, or ``None`` if it has not."""
        return self._journal.state.get("finished", {}).get(f"{dataset.name}/{step}")

    def finish(self, dataset: Dataset, step: str) -> None:
        """Record that a step has finished."""
        with self._lock:
            state = self._journal.state
            finished = {**state["finished"], f"{dataset.name}/{step}": state["attempt"]}
            self._journal.record(**{**state, "finished": finished})


def run_datasets(
    warehouse: Warehouse,
    raw_paths: Mapping[Dataset, str],
    run_date: date,
    dimension_files: DimensionFiles,
    audits: Mapping[Dataset, Callable[[DataFrame], None]] | None = None,
    resume: bool = True,
    file_count: int | None = None,
) -> None:
    """Land, transform and load the datasets in ``raw_paths`` concurrently.

    A failed step is retried once. A dataset that still fails does not block the others; all
    failures are raised together at the end. Rerunning with the same arguments then skips the
    completed steps; disable ``resume`` if the input has since been corrected. Each dataset's
    audit runs on its new table rows before they are published. Each fact is written as
    ``file_count`` files or, if unset, as one file per input split with no shuffle.
    """
    dimensions = dimension_files.read(warehouse.spark)
    run_log = RunLog(warehouse)
    run_log.begin(
        raw_paths, run_date, resume, file_count=file_count, **asdict(dimension_files)
    )

    def run_dataset(dataset: Dataset) -> Exception | None:
        actions = {
            "land": lambda: warehouse.land(dataset, raw_paths[dataset], run_date),
            "transform": lambda: warehouse.transform(
                dataset, run_date, dimensions, file_count
            ),
            "load": lambda: warehouse.load(dataset, audit=(audits or {}).get(dataset)),
        }
        try:
            warehouse.table(dataset).register()
            for step in STEPS:
                if run_log.finished_in(dataset, step) is None:
                    _run_with_retry(actions[step], f"{step} of {dataset.name}")
                    run_log.finish(dataset, step)
        except Exception as error:
            error.add_note(f"While running dataset {dataset.name}.")
            return error
        return None

    results = map_concurrently(warehouse.spark, run_dataset, raw_paths)
    if failures := [error for error in results if error is not None]:
        raise ExceptionGroup(
            f"{len(failures)} of {len(results)} datasets failed", failures
        )


def _run_with_retry(action: Callable[[], None], label: str) -> None:
    try:
        action()
    except Exception:
        logger.warning("Step %s failed and is tried once more.", label, exc_info=True)
        action()


def summarise_run(
    warehouse: Warehouse, datasets: Iterable[Dataset], run_date: date
) -> DataFrame:
    """Count the rows in each step's persisted output for each dataset."""

    def summarise_dataset(dataset: Dataset) -> DataFrame:
        outputs = warehouse.step_outputs(dataset, run_date)
        table_stats = outputs["load"].agg(
            F.count("*").alias("table_rows"),
            F.min(dataset.pickup_time).alias("first_pickup"),
            F.max(dataset.pickup_time).alias("last_pickup"),
        )
        return table_stats.select(
            F.lit(dataset.name).alias("dataset"),
            F.lit(dataset.stage_name).alias("stage_name"),
            F.lit(dataset.table_name).alias("target_table"),
            outputs["land"].agg(F.count("*")).scalar().alias("raw_rows"),
            outputs["transform"].agg(F.count("*")).scalar().alias("fact_rows"),
            "*",
        )

    return union_all(map(summarise_dataset, datasets))


def _run_from_inputs(
    inputs: Inputs, datasets: Iterable[Dataset], run_date: date, out_dir: str | None
) -> Warehouse:
    out_dir = out_dir or create_scratch_folder(inputs.spark)
    warehouse = Warehouse.below(inputs.spark, out_dir)
    raw_paths = {dataset: inputs.path(dataset.raw_table) for dataset in datasets}
    run_datasets(
        warehouse,
        raw_paths,
        run_date,
        DimensionFiles.export(inputs.dimensions, out_dir),
    )
    return warehouse


def green_end_to_end(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Land, transform and load the green trips, and return their warehouse table."""
    inputs = Inputs(spark, data_dir)
    run_date = run_date or date.today()
    return _run_from_inputs(inputs, [GREEN], run_date, out_dir).table(GREEN).read()


def fhvhv_end_to_end(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Land, transform and load the for-hire trips, and return their warehouse table."""
    inputs = Inputs(spark, data_dir)
    run_date = run_date or date.today()
    return _run_from_inputs(inputs, [FHVHV], run_date, out_dir).table(FHVHV).read()


def run_all_datasets(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Land, transform and load every dataset, and report row counts for each step."""
    inputs = Inputs(spark, data_dir)
    run_date = run_date or date.today()
    return summarise_run(
        _run_from_inputs(inputs, DATASETS, run_date, out_dir), DATASETS, run_date
    )
