"""Tests for CSV dimensions, raw Parquet with schema drift, stages and the landing zone."""

from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import column, trips
from tests.comparing import assert_same_rows, get_physical_plan
from tripmart.job_index import JOBS
from tripmart.plans.datasets import FHVHV, GREEN
from tripmart.plans.facts import build_fact
from tripmart.schemas import (
    AmbiguousColumnsError,
    create_literal_df,
    uppercase_column_names,
)
from tripmart.sources.csv_files import read_csv, read_csv_text, write_csv
from tripmart.sources.csv_types import infer_spark_types
from tripmart.sources.dimensions import DimensionFiles
from tripmart.sources.inputs import Inputs
from tripmart.sources.landing import LandingZone
from tripmart.sources.raw_files import read_raw
from tripmart.sources.stage import create_stage


def write_parquet(path, **columns):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)
    return str(path)


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text(' ,"\\\n\r\t#\0a東﻿ ', max_size=6), min_size=60, max_size=60))
def test_csv_round_trip_preserves_text_and_reads_empty_as_null(
    spark, tmp_path_factory, texts
):
    path = str(tmp_path_factory.mktemp("csv"))
    columns = {"number": "int", "inner": "string", "last": "string"}
    rows = [
        (index, text, text) for index, text in enumerate([*texts, None, "x" * 50_000])
    ]
    write_csv(create_literal_df(spark, rows, columns), path)
    expected = [(index, text or None, text or None) for index, text, _ in rows]
    assert_same_rows(read_csv(spark, path, columns), expected)


class TestDimensionFiles:
    @staticmethod
    def read(spark, folder, zones_csv, calendar_csv="DATE_KEY,DATE\n", **options):
        (folder / "zones.csv").write_bytes(zones_csv.encode())
        (folder / "days.csv").write_bytes(calendar_csv.encode())
        paths = DimensionFiles(
            str(folder / "zones.csv"), str(folder / "days.csv"), **options
        )
        return paths.read(spark)

    def test_resolves_columns_by_header(self, spark, tmp_path):
        zones_csv = '﻿LocationID,Note,TAXI_ZONE_KEY\r\n7,"a, b",1\r\n'
        calendar_csv = "DATE,DATE_KEY\n1/2/2023,5\n"
        dimensions = self.read(
            spark, tmp_path, zones_csv, calendar_csv, date_format="M/d/y"
        )
        assert_same_rows(dimensions.zones, [(1, 7, None, None, None)])
        assert_same_rows(dimensions.calendar, [(5, date(2023, 1, 2), None, None)])

    def test_type_inference_allows_string_keys_and_fractional_location_ids(
        self, spark, tmp_path
    ):
        zones_csv = "taxi_zone_key,locationid\nZ1,1.0\nZ2,1.5\n"
        calendar_csv = "DATE_KEY,DATE\n5,2023-03-12\n"
        dimensions = self.read(
            spark, tmp_path, zones_csv, calendar_csv, infer_types=True
        )
        fact_df = build_fact(trips(spark, GREEN, {}), GREEN, dimensions)
        assert_same_rows(
            fact_df["PICK_UP_LOCATION_KEY", "LPEP_PICKUP_DATE_KEY"], [("Z1", 5)]
        )

    def test_missing_natural_key_column_raises(self, spark, tmp_path):
        with pytest.raises(ValueError, match="locationid"):
            self.read(spark, tmp_path, "taxi_zone_key,location\n1,7\n")

    def test_malformed_natural_key_raises(self, spark, tmp_path):
        dimensions = self.read(spark, tmp_path, "taxi_zone_key,locationid\n1,seven\n")
        with pytest.raises(Exception, match="MALFORMED_RECORD|FAILED_READ_FILE"):
            dimensions.zones.collect()


def test_type_inference_considers_all_rows(spark, tmp_path):
    lines = [
        "whole,mixed,flag,day,no.day,blank",
        *["-1,1,TRUE,2024-02-29,2023-01-01,"] * 2000,
    ]
    (tmp_path / "any.csv").write_text("\n".join([*lines, ",2.5e1,false,,2023-02-29,"]))
    path = str(tmp_path / "any.csv")
    df = read_csv(spark, path, infer_spark_types(read_csv_text(spark, path)))
    data_types = [data_type for _, data_type in df.dtypes]
    assert data_types == ["bigint", "double", "boolean", "date", "string", "string"]
    assert_same_rows(
        df.filter("mixed > 1"), [(None, 25.0, False, None, "2023-02-29", None)]
    )


class TestRawFiles:
    @pytest.fixture
    def months(self, tmp_path):
        int32_fees = pa.array([2, 4], pa.int32())
        return [
            write_parquet(
                tmp_path / "1.parquet", id=[1], fee=int32_fees[:1], note=["a"]
            ),
            write_parquet(tmp_path / "2.parquet", Fee=[2.5], ID=[2]),
            write_parquet(
                tmp_path / "3.parquet", id=[3], fee=int32_fees[1:], note=["c"]
            ),
            write_parquet(tmp_path / "4.parquet", FEE=[2**40], id=[4]),
        ]

    @pytest.mark.parametrize("given_as", ["files", "reversed files", "folder"])
    def test_merges_drifted_schemas(self, spark, tmp_path, months, given_as):
        paths = {
            "files": months,
            "reversed files": months[::-1],
            "folder": [str(tmp_path)],
        }
        df = read_raw(spark, *paths[given_as])
        assert df.dtypes == [("ID", "bigint"), ("FEE", "double"), ("NOTE", "string")]
        assert_same_rows(
            df, [(1, 2.0, "a"), (2, 2.5, None), (3, 4.0, "c"), (4, 2.0**40, None)]
        )

    def test_preserves_partition_columns_under_schema_drift(self, spark, tmp_path):
        write_parquet(tmp_path / "month=2023-01-01" / "a.parquet", fee=[2])
        write_parquet(tmp_path / "month=2023-02-01" / "a.parquet", fee=[2.5])
        expected = [(2.0, date(2023, 1, 1)), (2.5, date(2023, 2, 1))]
        assert_same_rows(read_raw(spark, str(tmp_path))["FEE", "MONTH"], expected)
        assert column(read_raw(spark, f"{tmp_path}/*/*.parquet"), "FEE") == [2.0, 2.5]

    def test_files_with_same_schema_share_a_scan(self, spark, months):
        assert get_physical_plan(read_raw(spark, *months)).count("FileScan") == 3

    def test_case_collision_raises_with_column_names(self, spark, tmp_path, months):
        ambiguous_path = write_parquet(tmp_path / "5.parquet", id=[5], fee=[1], Fee=[2])
        with pytest.raises(AmbiguousColumnsError, match="5.parquet.*'fee' and 'Fee'"):
            read_raw(spark, *months, ambiguous_path)
        with pytest.raises(AmbiguousColumnsError, match="'fee' and 'Fee'"):
            uppercase_column_names(spark.sql("SELECT 1 AS fee, 2 AS Fee"))


class TestJobsOnDriftedFiles:
    @pytest.fixture
    def drifted_dir(self, small_dir, tmp_path):
        """The small tables, with column case, order and numeric types changed in half the trips."""
        for table_name in ("taxi_zone_dim.parquet", "date_dim.parquet"):
            (tmp_path / table_name).symlink_to(Path(small_dir, table_name))
        for table_name in ("green_trips.parquet", "fhvhv_trips.parquet"):
            table = pq.read_table(Path(small_dir, table_name))
            old_cols = {name: table[name][:300] for name in table.column_names}
            new_cols = {
                name.title(): table[name][300:] for name in reversed(table.column_names)
            }
            if "Ehail_Fee" in new_cols:
                new_cols["Ehail_Fee"] = new_cols["Ehail_Fee"].cast(pa.float64())
            old_cols["pulocationid"] = old_cols["pulocationid"].cast(pa.int32())
            write_parquet(tmp_path / table_name / "older.parquet", **old_cols)
            write_parquet(tmp_path / table_name / "newer.parquet", **new_cols)
        return str(tmp_path)

    def test_wider_type_overrides_declared_type(self, spark, drifted_dir):
        expected = {**GREEN.raw_columns, "ehail_fee": "double"}
        assert Inputs(spark, drifted_dir).trips(GREEN).dtypes == list(expected.items())

    @pytest.mark.parametrize(
        "name",
        [
            "green_rejects",
            "load_reconciliation",
            "raw_column_profile",
            "partitioned_fact_write",
        ],
    )
    def test_schema_drift_does_not_change_results(
        self, spark, small_dir, drifted_dir, name
    ):
        assert_same_rows(JOBS[name](spark, drifted_dir), JOBS[name](spark, small_dir))


class TestStage:
    def test_recursively_reads_only_matching_files(self, spark, tmp_path):
        folder = tmp_path / "a parquet 100% stage"
        names = [
            "a.parquet",
            "sub/b.parquet.bak",
            "parquet_fix/c.dat",
            "D.PARQUET",
            "../e.parquet",
        ]
        for index, name in enumerate(names):
            write_parquet(folder / name, number=[index])
        (folder / "0 notes.txt").write_text("not Parquet at all")

        create_stage(spark, "some_stage", str(folder))
        assert column(spark.table("some_stage"), "NUMBER") == [0, 1, 2]
        create_stage(spark, "some_stage", str(folder), pattern=r"(?i)\w\.parquet")
        assert column(spark.table("some_stage"), "NUMBER") == [0, 3]

    def test_empty_stage_raises(self, spark, tmp_path):
        with pytest.raises(FileNotFoundError):
            create_stage(spark, "some_stage", str(tmp_path))


def test_reingesting_a_date_overwrites_only_its_partition(spark, tmp_path):
    landing = LandingZone(spark, str(tmp_path))
    may = {"ingest_date": date(2023, 5, 1)}
    june = {"ingest_date": date(2023, 6, 1)}
    landing.land_deliveries(trips(spark, GREEN, may, may, june, june), GREEN)
    landing.land_deliveries(trips(spark, FHVHV, may), FHVHV)
    landing.land_deliveries(trips(spark, GREEN, {**june, "fare_amount": 9.0}), GREEN)

    assert landing.days(GREEN) == [date(2023, 5, 1), date(2023, 6, 1)]
    may_df = spark.read.parquet(landing.folder(GREEN, date(2023, 5, 1)))
    assert (may_df.count(), may_df.columns) == (2, list(GREEN.raw_columns))
    latest_df = landing.read_newest(GREEN)
    assert column(latest_df, "fare_amount") == [9.0]
    assert all("2023-06-01" in path for path in latest_df.inputFiles())
    assert landing.read_newest(FHVHV).count() == 1


def test_single_large_partition_is_written_as_one_file_per_core(spark, tmp_path):
    landing = LandingZone(spark, str(tmp_path))
    ingest_date = date(2023, 5, 1)
    num_cores = spark.sparkContext.defaultParallelism
    landing.land(
        spark.range(0, num_cores * 20_000, numPartitions=1), GREEN, ingest_date
    )
    assert (
        len(spark.read.parquet(landing.folder(GREEN, ingest_date)).inputFiles())
        == num_cores
    )
