"""Build and inspect a star-schema warehouse of taxi and for-hire trips."""

import inspect
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from tripmart.job_index import JOBS
from tripmart.jobs.fact_build import write_fact
from tripmart.jobs.full_run import run_datasets, summarise_run
from tripmart.jobs.warehouse import Warehouse
from tripmart.plans.datasets import DATASETS, Dataset
from tripmart.session import build_session
from tripmart.sources.csv_files import ISO_DATE
from tripmart.sources.dimensions import DimensionFiles
from tripmart.sources.stage import FILE_PATTERN

Job = Callable[..., DataFrame]


def _parse_dataset(name: str) -> Dataset:
    datasets = {dataset.name: dataset for dataset in DATASETS}
    if name not in datasets:
        raise ArgumentTypeError(
            f"unknown dataset {name!r}; choose from {', '.join(datasets)}"
        )
    return datasets[name]


def _parse_raw_source(text: str) -> tuple[Dataset, str]:
    name, _, path = text.partition("=")
    if not path:
        raise ArgumentTypeError(f"expected DATASET=PATH, not {text!r}")
    return _parse_dataset(name), path


def _get_dimension_files(args: Namespace) -> DimensionFiles:
    return DimensionFiles(args.zones, args.calendar, args.date_format, args.infer_types)


def _get_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse.below(spark, args.warehouse, args.database)


def _handle_fact(spark: SparkSession, args: Namespace) -> None:
    dimension_files = _get_dimension_files(args)
    fact_df = write_fact(
        spark, args.dataset, args.raw, args.output, dimension_files, args.files
    )
    print(f"Wrote {fact_df.count()} rows to {args.output}.")


def _handle_run(spark: SparkSession, args: Namespace) -> None:
    warehouse = _get_warehouse(spark, args)
    raw_paths = dict(args.sources)
    options = {"resume": not args.anew, "file_count": args.files}
    run_datasets(
        warehouse, raw_paths, args.run_date, _get_dimension_files(args), **options
    )
    summarise_run(warehouse, raw_paths, args.run_date).show(truncate=False)


def _handle_load(spark: SparkSession, args: Namespace) -> None:
    warehouse = _get_warehouse(spark, args)
    warehouse.load(args.dataset, args.pattern)
    table = warehouse.table(args.dataset)
    print(f"{table.name} now holds {table.read().count()} rows, in {table.folder}.")


def _handle_truncate(spark: SparkSession, args: Namespace) -> None:
    table = _get_warehouse(spark, args).table(args.dataset)
    table.truncate()
    print(f"{table.name} is now empty.")


def _handle_unused(spark: SparkSession, args: Namespace) -> None:
    for folder in _get_warehouse(spark, args).table(args.dataset).unused_folders():
        print(folder)


def _get_job_options(job: Job) -> list[inspect.Parameter]:
    """Return the job's parameters after the Spark session and data directory."""
    return list(inspect.signature(job).parameters.values())[2:]


def _get_job_summary(job: Job) -> str:
    return inspect.getdoc(job).splitlines()[0]


def _handle_job(spark: SparkSession, args: Namespace) -> None:
    options = {
        option.name: getattr(args, option.name) for option in _get_job_options(args.job)
    }
    result_df = args.job(spark, args.data_dir, **options)
    if args.save:
        result_df.write.parquet(args.save)
        print(f"Saved the result to {args.save}.")
    else:
        result_df.show(truncate=40)


def add_job_commands(parser: ArgumentParser, jobs: Mapping[str, Job]) -> None:
    """Add a subcommand for each job, exposing its parameters as options."""
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="NAME")
    for name, job in jobs.items():
        summary = _get_job_summary(job)
        command = subparsers.add_parser(
            name, description=summary, help=summary.replace("%", "%%")
        )
        command.add_argument("data_dir", help="folder with the input tables")
        command.add_argument(
            "--save", help="write the whole result to this new Parquet folder"
        )
        for option in _get_job_options(job):
            option_type, *_ = get_args(option.annotation) or [option.annotation]
            command.add_argument(
                f"--{option.name.replace('_', '-')}",
                type=date.fromisoformat if option_type is date else option_type,
                default=option.default,
                help="default: %(default)s",
            )
        command.set_defaults(action=_handle_job, job=job)


def build_parser() -> ArgumentParser:
    """Build the argument parser. Subcommands that need Spark set ``action``."""
    dimension_args = ArgumentParser(add_help=False)
    dimension_args.add_argument(
        "--zones", required=True, help="CSV file of the zone dimension"
    )
    dimension_args.add_argument(
        "--calendar", required=True, help="CSV file of the date dimension"
    )
    dimension_args.add_argument(
        "--date-format", default=ISO_DATE, help="how the calendar writes days"
    )
    dimension_args.add_argument(
        "--infer-types",
        action="store_true",
        help="take the CSV files' types from their values",
    )
    warehouse_args = ArgumentParser(add_help=False)
    warehouse_args.add_argument(
        "--warehouse", required=True, help="root folder of the warehouse"
    )
    warehouse_args.add_argument("--database", help="catalog database of the tables")
    dataset_args = ArgumentParser(add_help=False)
    dataset_args.add_argument("dataset", type=_parse_dataset, help="green or fhvhv")

    parser = ArgumentParser(prog="tripmart", description=__doc__)
    add_command = parser.add_subparsers(dest="command", required=True).add_parser

    run = add_command(
        "run",
        parents=[dimension_args, warehouse_args],
        help="land, transform and load datasets",
    )
    run.add_argument(
        "sources", nargs="+", type=_parse_raw_source, metavar="DATASET=PATH"
    )
    run.add_argument("--run-date", type=date.fromisoformat, default=date.today())
    run.add_argument(
        "--anew", action="store_true", help="do not resume an unfinished run"
    )
    run.add_argument("--files", type=int, help="spread each fact over this many files")
    run.set_defaults(action=_handle_run)

    fact = add_command(
        "fact", parents=[dataset_args, dimension_args], help="only build a fact folder"
    )
    fact.add_argument("raw", help="Parquet file or folder of raw trips")
    fact.add_argument("output", help="folder that the fact replaces")
    fact.add_argument("--files", type=int, help="spread the rows over this many files")
    fact.set_defaults(action=_handle_fact)

    load = add_command(
        "load",
        parents=[dataset_args, warehouse_args],
        help="only refresh a table from its stage",
    )
    load.add_argument(
        "--pattern", default=FILE_PATTERN, help="regular expression for file paths"
    )
    load.set_defaults(action=_handle_load)

    truncate = add_command(
        "truncate", parents=[dataset_args, warehouse_args], help="empty a table"
    )
    truncate.set_defaults(action=_handle_truncate)

    unused = add_command(
        "unused",
        parents=[dataset_args, warehouse_args],
        help="list a table's old folders",
    )
    unused.set_defaults(action=_handle_unused)

    add_job_commands(
        add_command("job", help="run a job on a folder of input tables"), JOBS
    )
    add_command("list", help="list the jobs")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the command in its own Spark session."""
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, job in JOBS.items():
            print(f"{name:27}{_get_job_summary(job)}")
        return
    with build_session(f"tripmart {args.command}") as spark:
        args.action(spark, args)
