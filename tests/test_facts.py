"""Tests for building facts from raw trips and conforming them to the warehouse schema."""

import math
from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException

from tests.builders import DAY, column, dimensions, trips
from tests.comparing import assert_same_rows, get_physical_plan
from tripmart.jobs.fact_build import fhvhv_fact, write_fact
from tripmart.jobs.fact_layouts import (
    summarise_month_partitions,
    partitioned_fact_write,
    write_fact_by_month,
)
from tripmart.operators import broadcast
from tripmart.plans.datasets import DATASETS, FHVHV, GREEN
from tripmart.plans.facts import (
    build_fact,
    find_rejected_trips,
    conform_to_table_schema,
)
from tripmart.schemas import create_literal_df
from tripmart.sources.dimensions import DimensionFiles
from tripmart.sources.inputs import Inputs


@pytest.mark.parametrize("dataset", DATASETS, ids=str)
def test_fact_and_table_match_declared_schemas(spark, dataset):
    fact_df = build_fact(trips(spark, dataset, {}), dataset, dimensions(spark))
    assert fact_df.dtypes == list(dataset.fact_columns.items())
    assert conform_to_table_schema(fact_df, dataset).dtypes == list(
        dataset.table_columns.items()
    )


def test_error_lists_all_missing_raw_columns(spark):
    raw_df = trips(spark, GREEN, {}).drop("vendorid", "extra", "congestion_surcharge")
    with pytest.raises(ValueError, match="raw green trips: EXTRA, VENDORID$"):
        build_fact(raw_df, GREEN, dimensions(spark))


def test_lookup_codes_are_compared_numerically(spark):
    codes = [2.0, 6.0, 1.5, 7.0, math.nan, None]
    raw_df = trips(spark, GREEN, *({"ratecodeid": code} for code in codes))
    assert column(build_fact(raw_df, GREEN, dimensions(spark)), "RATE_CODE_KEY") == [
        2,
        6,
    ]


def test_unmatched_date_drops_green_trips_but_keeps_fhvhv_trips(spark):
    times = [datetime(2023, 3, 12, 23, 59, 59, 999999), datetime(2023, 3, 13), None]
    green_df = trips(spark, GREEN, *({"lpep_dropoff_datetime": time} for time in times))
    fhvhv_df = trips(spark, FHVHV, *({"dropoff_datetime": time} for time in times))
    dims = dimensions(spark)
    assert column(build_fact(green_df, GREEN, dims), "LPEP_DROPOFF_DATE_KEY") == [501]
    assert column(build_fact(fhvhv_df, FHVHV, dims), "DROPOFF_DATE_KEY") == [
        None,
        None,
        501,
    ]


def test_duplicate_dimension_rows_fan_out_in_each_join(spark):
    duplicated_dims = dimensions(spark, locations=(1, 1, 1), days=(DAY, DAY))
    assert (
        build_fact(trips(spark, GREEN, {}), GREEN, duplicated_dims).count()
        == 3**2 * 2**2
    )
    assert (
        build_fact(trips(spark, FHVHV, {}), FHVHV, duplicated_dims).count()
        == 3**2 * 2**4
    )


def test_rejected_trips_keep_all_columns_and_report_first_failed_lookup(spark):
    raw_df = trips(
        spark, GREEN, {}, {"vendorid": 9, "pulocationid": 9}, {"dolocationid": None}
    )
    rejected_df = find_rejected_trips(
        raw_df, GREEN, dimensions(spark, locations=(1, 1))
    )
    assert rejected_df.columns == [*GREEN.raw_columns, "reason"]
    assert column(rejected_df, "reason") == ["dropoff_zone", "vendor"]


@pytest.mark.parametrize(("dataset", "joins"), [(GREEN, 4), (FHVHV, 6)], ids=str)
def test_fact_plan_avoids_shuffles_and_pushes_down_filters(
    spark, small_dir, set_conf, dataset, joins
):
    set_conf("spark.sql.maxMetadataStringLength", "2000")
    plan = get_physical_plan(Inputs(spark, small_dir).fact(dataset))
    assert plan.count("BroadcastHashJoin") == joins
    assert "hashpartitioning" not in plan
    assert f"In({dataset.lookups[0].column}, " in plan
    assert "source_month" not in plan


def test_dimensions_above_broadcast_limit_use_shuffle_join(
    spark, small_dir, set_conf, monkeypatch
):
    expected = Inputs(spark, small_dir).fact(FHVHV).collect()
    monkeypatch.setattr(broadcast, "BROADCAST_LIMIT", 10)
    set_conf("spark.sql.autoBroadcastJoinThreshold", "10")
    fact_df = Inputs(spark, small_dir).fact(FHVHV)
    assert "Broadcast" not in get_physical_plan(fact_df)
    assert_same_rows(fact_df, expected)


@pytest.mark.parametrize("ansi", ["true", "false"])
class TestTableRows:
    @pytest.fixture(autouse=True)
    def ansi_mode(self, set_conf, ansi):
        set_conf("spark.sql.ansi.enabled", ansi)

    def test_rounds_half_away_from_zero_and_nulls_non_finite_counts(self, spark):
        counts = [(2.5,), (-2.5,), (0.49,), (math.nan,), (math.inf,), (None,)]
        result_df = conform_to_table_schema(
            create_literal_df(spark, counts, {"passenger_count": "double"}), GREEN
        )
        assert column(result_df, "PASSENGER_COUNT") == [None, None, None, -3, 0, 3]

    def test_matches_columns_by_name_and_fills_missing_with_null(self, spark):
        schema = {"extra": "int", "unrelated": "int", "Lpep_pickup_datetime": "string"}
        staged_df = create_literal_df(
            spark, [(2, 9, "2023-03-12T02:30:00.000001")], schema
        )
        loaded_row = conform_to_table_schema(staged_df, GREEN).first().asDict()
        assert {
            name: value for name, value in loaded_row.items() if value is not None
        } == {
            "EXTRA": 2.0,
            "LPEP_PICKUP_DATETIME": datetime(2023, 3, 12, 2, 30, 0, 1),
        }

    @pytest.mark.parametrize(
        ("name", "stored_type", "value"),
        [
            ("PASSENGER_COUNT", "double", 1e39),
            ("FARE_AMOUNT", "string", "1d"),
            ("FARE_AMOUNT", "boolean", True),
            ("LPEP_PICKUP_DATETIME", "string", "2023"),
            ("LPEP_PICKUP_DATETIME", "bigint", 1675209600),
        ],
    )
    def test_invalid_cast_raises(self, spark, name, stored_type, value):
        staged_df = create_literal_df(spark, [(value,)], {name: stored_type})
        with pytest.raises(PySparkException, match=f"{name} must be"):
            conform_to_table_schema(staged_df, GREEN).collect()


def test_fact_job_ignores_column_case_and_order_and_overwrites_output(
    spark, small_dir, tmp_path
):
    inputs = Inputs(spark, small_dir)
    dimension_files = DimensionFiles.export(inputs.dimensions, str(tmp_path))
    columns = list(reversed(FHVHV.raw_columns))
    raw_path = str(tmp_path / "raw")
    output_path = tmp_path / "fact"
    inputs.trips(FHVHV).select(*columns).toDF(*map(str.title, columns)).write.parquet(
        raw_path
    )

    write_fact(spark, FHVHV, raw_path, str(output_path), dimension_files)
    assert len(list(output_path.glob("*.parquet"))) == 10
    written_df = write_fact(
        spark, FHVHV, raw_path, str(output_path), dimension_files, file_count=3
    )
    row_counts = column(written_df.groupBy("_metadata.file_name").count(), "count")
    assert len(row_counts) == 3 and row_counts[-1] - row_counts[0] <= 1
    assert_same_rows(written_df, inputs.fact(FHVHV))


def test_fhvhv_job_writes_ten_files_unless_overridden(spark, small_dir):
    assert len(fhvhv_fact(spark, small_dir).inputFiles()) == 10
    assert len(fhvhv_fact(spark, small_dir, file_count=4).inputFiles()) == 4


def test_required_lookup_uses_inner_join(spark, small_dir):
    inputs = Inputs(spark, small_dir)
    fact_df = inputs.fact(FHVHV.requiring("pickup_date"))
    assert get_physical_plan(fact_df).count("LeftOuter") == 3
    assert_same_rows(fact_df, inputs.fact(FHVHV).where("PICKUP_DATE_KEY IS NOT NULL"))


def test_month_partitions_contain_every_fact_row(spark, data_dir):
    expected_df = spark.sql(
        """SELECT trunc(to_date(time), 'month'), count(*), min(time), max(time), 1
        FROM (SELECT pickup_datetime AS time FROM {fact})
        GROUP BY 1""",
        fact=Inputs(spark, data_dir).fact(FHVHV),
    )
    assert_same_rows(partitioned_fact_write(spark, data_dir), expected_df)


def test_tasks_write_multiple_files_when_task_count_is_capped(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("tripmart.sinks.folders.MAX_WRITE_TASKS", 4)
    trips(spark, FHVHV, *[{}] * 2000).write.parquet(str(tmp_path / "raw"))
    raw_df = spark.read.parquet(str(tmp_path / "raw"))
    output_path = tmp_path / "fact"
    written_df = write_fact_by_month(
        raw_df, FHVHV, dimensions(spark), str(output_path), max_rows=100
    )

    row_counts = column(written_df.groupBy("_metadata.file_name").count(), "count")
    assert (sum(row_counts), row_counts[-1]) == (2000, 100) and len(row_counts) <= 25
    assert (
        len({file.name.split("-")[1] for file in output_path.glob("*/*.parquet")}) <= 5
    )


def test_files_stay_balanced_despite_rejected_trips_and_join_fan_out(
    spark, medium_dir, tmp_path
):
    inputs = Inputs(spark, medium_dir)
    written_df = write_fact_by_month(
        inputs.trips(FHVHV), FHVHV, inputs.dimensions, str(tmp_path), 500
    )
    row_counts = (
        written_df.groupBy("pickup_month", "_metadata.file_name").count().toPandas()
    )
    for _, month_counts in row_counts.groupby("pickup_month", dropna=False)["count"]:
        assert month_counts.max() <= min(500, 1.5 * month_counts.min())
        assert len(month_counts) <= 2 * math.ceil(month_counts.sum() / 500)


@pytest.mark.parametrize("max_rows", [300, 1000, 3000])
def test_identical_trips_are_written_to_few_balanced_files(spark, tmp_path, max_rows):
    outliers = [{"pickup_datetime": None}, {"pickup_datetime": datetime(1970, 1, 5)}]
    trips(spark, FHVHV, *[{}] * 3000, *outliers).write.parquet(str(tmp_path / "raw"))
    raw_df = spark.read.parquet(str(tmp_path / "raw"))
    output_path = str(tmp_path / "fact")
    written_df = write_fact_by_month(
        raw_df, FHVHV, dimensions(spark), output_path, max_rows
    )

    partitions = {
        row.pickup_month: row
        for row in summarise_month_partitions(written_df, FHVHV).collect()
    }
    assert set(partitions) == {None, date(1970, 1, 1), date(2023, 3, 1)}
    for partition in partitions.values():
        min_files = math.ceil(partition.fact_rows / max_rows)
        assert min_files <= partition.data_files <= 2 * min_files
    march_df = written_df.where("pickup_month = '2023-03-01'")
    row_counts = column(march_df.groupBy("_metadata.file_name").count(), "count")
    assert sum(row_counts) == 3000 and row_counts[-1] <= min(
        max_rows, 2 * row_counts[0]
    )
    assert spark.read.parquet(output_path).columns == [
        *FHVHV.fact_columns,
        "pickup_month",
    ]
