"""Tests for the CLI, run in the shared test SparkSession."""

import pytest

from tests.builders import dimensions, trips
from tripmart.cli import build_parser, main
from tripmart.job_index import JOBS
from tripmart.plans.datasets import GREEN
from tripmart.sources.dimensions import DimensionFiles


@pytest.fixture
def command(spark, capsys):
    def run_command(*argv):
        args = build_parser().parse_args(list(map(str, argv)))
        args.action(spark, args)
        return capsys.readouterr().out

    return run_command


def test_steps_run_end_to_end_and_individually(spark, tmp_path, command):
    dimension_files = DimensionFiles.export(dimensions(spark), str(tmp_path))
    csv_args = (
        "--zones",
        dimension_files.zones,
        "--calendar",
        dimension_files.calendar,
    )
    warehouse_args = ("--warehouse", tmp_path / "warehouse")
    raw_path = str(tmp_path / "raw")
    trips(spark, GREEN, {}, {}, {"vendorid": 9}).write.parquet(raw_path)

    assert "Wrote 2 rows" in command(
        "fact", "green", raw_path, tmp_path / "fact", *csv_args
    )
    assert "FACT_GREEN_TRIP" in command(
        "run", f"green={raw_path}", "--files", 2, *csv_args, *warehouse_args
    )
    command("truncate", "green", *warehouse_args)
    assert spark.table("FACT_GREEN_TRIP").count() == 0
    load_output = command("load", "green", *warehouse_args)
    assert "holds 2 rows" in load_output
    unused_folders = command("unused", "green", *warehouse_args).splitlines()
    assert unused_folders and not any(
        folder in load_output for folder in unused_folders
    )


def test_save_option_writes_job_result(spark, small_dir, tmp_path, command):
    command("job", "late_trips", small_dir, "--save", tmp_path / "result")
    assert "months_late" in spark.read.parquet(str(tmp_path / "result")).columns


def test_job_parameters_are_exposed_as_cli_options(small_dir, tmp_path, command):
    command(
        "job",
        "green_end_to_end",
        small_dir,
        "--out-dir",
        tmp_path,
        "--run-date",
        "2023-07-04",
    )
    assert (tmp_path / "landing" / "dataset=green" / "landing_day=2023-07-04").is_dir()
    assert "HV000" in command("job", "feed_gaps", small_dir)
    assert "HV000" not in command(
        "job", "feed_gaps", small_dir, "--min-gap-seconds", "1e8"
    )


def test_list_prints_every_job_with_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(JOBS)
    assert all(line.endswith(".") for line in lines)


@pytest.mark.parametrize(
    "words",
    [
        ["truncate", "yellow", "--warehouse", "w"],
        ["job", "late_trips", "data", "--out-dir", "out"],
    ],
)
def test_rejects_invalid_arguments_before_spark_starts(words):
    with pytest.raises(SystemExit):
        main(words)
