"""Tests for converting and loading staged JSON records. Malformed payloads are synthetic."""

import re
from datetime import date, datetime

import pytest

from tests.builders import column
from tests.comparing import assert_same_rows, get_physical_plan
from tripmart.jobs.warehouse import Warehouse
from tripmart.plans.datasets import GREEN
from tripmart.schemas import create_literal_df
from tripmart.sources.inputs import STAGED_RECORD_COLUMNS
from tripmart.staging.inspection import (
    count_fields,
    list_files,
    stage_validation,
    staged_key_orphans,
)
from tripmart.staging.loads import green_stage_load, full_refresh_per_run
from tripmart.staging.records import POSITION_COLUMNS, convert_records

INVALID = object()

CONVERSIONS = {
    "PASSENGER_COUNT": {
        "2.5": 3,
        "-2.5": -3,
        '"-0.5"': -1,
        "0.49999999999999999999": 0,
        "2.49999999999999999999": 2,
        "1000000000000000000000001.5": 10**24 + 2,
        "1.000000000000000000000001e24": 10**24 + 1,
        '"1.25E+1"': 13,
        "9007199254740993": 9007199254740993,
        "9" * 38: 10**38 - 1,
        "9" * 38 + ".4": 10**38 - 1,
        '"1e-999999999"': 0,
        "1e-999999999": 0,
        '"0e99"': 0,
        "null": None,
        "9" * 38 + ".5": INVALID,
        '"1e999999999"': INVALID,
        "1e999999999": INVALID,
        '""': INVALID,
        '"1,204"': INVALID,
        '"007"': INVALID,
        '"1\\n"': INVALID,
        "true": INVALID,
        "[1]": INVALID,
    },
    "FARE_AMOUNT": {
        "0.1": 0.1,
        '"1.25e1"': 12.5,
        "12345678901234567890123": 1.2345678901234568e22,
        "1e400": INVALID,
        '"NaN"': INVALID,
        '"1d"': INVALID,
        '" 1"': INVALID,
        '{"amount": 1}': INVALID,
    },
    "LPEP_PICKUP_DATETIME": {
        '"2023-03-12 02:30:00"': datetime(2023, 3, 12, 2, 30),
        '"2024-02-29T23:59:59.5"': datetime(2024, 2, 29, 23, 59, 59, 500000),
        '"2023-02-29 10:00:00"': INVALID,
        '"2023-01-01 24:00:00"': INVALID,
        '"2023-01-01 10:00:00.1234567"': INVALID,
        '"2023-01-01 10:00:00+01:00"': INVALID,
        '"2023-01-01"': INVALID,
        "1675209600": INVALID,
    },
    "STORE_AND_FWD_FLAG": {
        '" y "': " y ",
        '""': "",
        '"null"': "null",
        "null": None,
        "true": "true",
        "1.0": "1.0",
        "-1.50": "-1.50",
        "1234567890123456789012.5": "1234567890123456789012.5",
        "1e400": "1e400",
        '"Infinity 1.50"': "Infinity 1.50",
        r'[1E-2, "2.50 \" 3\\", {"4": 1e400}]': r'[1E-2,"2.50 \" 3\\",{"4":1e400}]',
        '{"b": [1, null], "a": "x"}': '{"b":[1,null],"a":"x"}',
    },
}


def create_staged_records(spark, payloads, run_day=1):
    rows = [
        ("a.parquet", i, date(2023, 6, run_day), payload)
        for i, payload in enumerate(payloads)
    ]
    return create_literal_df(spark, rows, STAGED_RECORD_COLUMNS)


def convert_payloads(spark, payloads):
    return (
        convert_records(create_staged_records(spark, payloads), GREEN)
        .orderBy("row_no")
        .collect()
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("name", CONVERSIONS)
def test_values_convert_exactly_or_report_errors(spark, set_conf, name, ansi):
    set_conf("spark.sql.ansi.enabled", ansi)
    cases = CONVERSIONS[name]
    rows = convert_payloads(spark, [f'{{"{name}": {text}}}' for text in cases])
    assert {
        text: INVALID if row.faults else row[name] for text, row in zip(cases, rows)
    } == cases
    assert {error.column_name for row in rows for error in row.faults or []} <= {name}


def test_rejects_payloads_that_are_not_a_single_json_object(spark):
    payloads = [
        None,
        "",
        "null",
        "7",
        "[]",
        "[{}]",
        "{",
        "{}}",
        "{} x",
        "{},{}",
        "{}{}",
        "{},null",
    ]
    payloads += [
        "{'EXTRA': 1}",
        '{"EXTRA": NaN}',
        '{"EXTRA": 01}',
        '{"x": [1,]}',
        '{"x": "\\q"}',
    ]
    payloads += [
        '{"EXTRA":1},null]} junk',
        '{"EXTRA":1},null],"x":[1',
        '{},{}],"items":[{}',
    ]
    assert count_fields(create_staged_records(spark, payloads), GREEN).isEmpty()
    rows = convert_payloads(spark, payloads)
    error_columns = [[error.column_name for error in row.faults or []] for row in rows]
    assert error_columns == [["*"]] * len(payloads)


def test_preserves_number_formatting_in_large_payload(spark):
    filler = ", ".join(['"a"'] * 100_000)
    (row,) = convert_payloads(
        spark, [f'{{"x": [{filler}], "STORE_AND_FWD_FLAG": 2.50}}']
    )
    assert row.STORE_AND_FWD_FLAG == "2.50"


def test_field_matching_is_case_sensitive_and_top_level_only(spark):
    payloads = [
        ' {"extra": 1, "Extra": "x", "MORE": {"EXTRA": 2}}\n',
        '{"extra": 1, "EXTRA": 3}',
    ]
    rows = convert_payloads(spark, payloads)
    assert [(row.EXTRA, row.faults) for row in rows] == [(None, None), (3, None)]


def test_duplicate_field_is_counted_once_per_record(spark):
    counts_df = count_fields(
        create_staged_records(spark, ['{"EXTRA": 1, "EXTRA": null}', "{}"]), GREEN
    )
    extra_counts = counts_df.filter("field_name = 'EXTRA'").first()
    assert (extra_counts.with_value + extra_counts.with_null, extra_counts.absent) == (
        1,
        1,
    )


def test_pattern_must_match_full_path(spark, awkward_dir):
    staged_df = spark.read.parquet(f"{awkward_dir}/staged_records.parquet")
    selected_df = list_files(staged_df, pattern=r".*\.parquet").filter("selected")
    assert {path.rsplit("/")[-1] for path in column(selected_df, "file_path")} == {
        "a.parquet"
    }


def test_quarantined_records_match_validation_errors(spark, awkward_dir, tmp_path):
    loaded_df = green_stage_load(spark, awkward_dir, str(tmp_path))
    assert_same_rows(spark.table(GREEN.table_name), loaded_df)
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine" / GREEN.stage_name))
    errors_df = stage_validation(spark, awkward_dir).filter("dataset = 'green'")
    assert all(column(errors_df, "message"))
    assert_same_rows(
        quarantine_df.select(*POSITION_COLUMNS),
        errors_df.select(*POSITION_COLUMNS).distinct(),
    )


def test_rejected_run_preserves_last_successful_load(spark, tmp_path):
    def refresh(*runs):
        staged_df = create_staged_records(spark, [])
        for day, values in runs:
            staged_df = staged_df.union(
                create_staged_records(spark, [f'{{"EXTRA": {v}}}' for v in values], day)
            )
        table = Warehouse.below(spark, str(tmp_path)).table(GREEN)
        report = (
            full_refresh_per_run(staged_df, GREEN, table).orderBy("run_date").collect()
        )
        return [
            (row.outcome, row.table_rows, row.serving_run_date.day) for row in report
        ]

    assert refresh((1, [1]), (2, [2, 3])) == [("loaded", 1, 1), ("loaded", 2, 2)]
    assert refresh((3, [4, "true"])) == [("refused", 2, 2)]
    assert column(spark.table(GREEN.table_name), "EXTRA") == [2.0, 3.0]


@pytest.mark.parametrize("job", [stage_validation, staged_key_orphans])
def test_fast_path_payloads_are_parsed_once_per_dataset(
    spark, small_dir, set_conf, job
):
    set_conf("spark.sql.debug.maxToStringFields", "1000")
    parser_inputs = re.findall(
        r'\{"\w+":\[, ([^#]+)', get_physical_plan(job(spark, small_dir))
    )
    assert sorted(parser_inputs) == ["if (isnull(plain"] * 2 + ["payload"] * 2
