"""Tests for dimension table maintenance."""

from tests.builders import column, trips
from tests.comparing import assert_same_rows
from tripmart.dimensions.bases import derive_bases
from tripmart.dimensions.bundle import dimension_bundle
from tripmart.dimensions.calendar import calendar_extension, find_missing_dates
from tripmart.dimensions.zone_edits import apply_zone_changes, zone_dim_upsert
from tripmart.plans.datasets import FHVHV
from tripmart.schemas import create_literal_df
from tripmart.sources.dimensions import (
    CALENDAR_COLUMNS,
    DIMENSION_NAMES,
    DimensionFiles,
)
from tripmart.sources.inputs import Inputs


def test_bundle_writes_each_dimension_table_with_its_schema(spark, small_dir, tmp_path):
    dimension_bundle(spark, small_dir, str(tmp_path))
    table_names = {folder.name for folder in (tmp_path / "dimensions").iterdir()}
    assert table_names == {f"dim_{name}" for name in DIMENSION_NAMES}
    rate_codes_df = spark.read.parquet(str(tmp_path / "dimensions" / "dim_rate_code"))
    assert rate_codes_df.filter("RATE_CODE_ID = 3").first() == (3, 3, "Newark")


def test_dimension_updates_are_readable_by_fact_jobs_and_idempotent(
    spark, awkward_dir, tmp_path
):
    inputs = Inputs(spark, awkward_dir)
    upserted_df = zone_dim_upsert(spark, awkward_dir, str(tmp_path)).drop("change_kind")
    new_dates_df = calendar_extension(spark, awkward_dir, str(tmp_path))
    stored_dims = DimensionFiles(
        str(tmp_path / "taxi_zone_dim_edited.csv"),
        str(tmp_path / "date_dim_extended.csv"),
    ).read(spark)

    assert_same_rows(stored_dims.zones, upserted_df.replace("", None))
    reapplied_df = apply_zone_changes(upserted_df, inputs.zone_changes)
    assert_same_rows(reapplied_df, upserted_df.selectExpr("*", "'unchanged'"))
    assert_same_rows(
        stored_dims.calendar.join(new_dates_df, "date_key", "left_anti"),
        inputs.calendar,
    )
    assert find_missing_dates(inputs.all_trips(), stored_dims.calendar).isEmpty()


def test_new_dates_use_yyyymmdd_key_unless_it_collides(spark, awkward_dir):
    new_dates_df = calendar_extension(spark, awkward_dir)
    new_keys = {str(row.full_date): row.date_key for row in new_dates_df.collect()}
    existing_keys = column(Inputs(spark, awkward_dir).calendar, "date_key")
    assert len({*new_keys.values(), *existing_keys} - {None}) == len(new_keys) + len(
        existing_keys
    )
    assert new_keys["2043-01-01"] == 20430101
    assert 20230313 in existing_keys and str(new_keys["2023-03-13"]).endswith(
        "020230313"
    )


def test_date_key_collision_is_resolved_when_max_bigint_key_exists(spark):
    existing_keys = [20230312, 10_020_230_312, 2**63 - 1, -(2**63)]
    calendar_df = create_literal_df(
        spark, [(key, None, None, None) for key in existing_keys], CALENDAR_COLUMNS
    )
    new_dates_df = find_missing_dates({FHVHV: trips(spark, FHVHV, {})}, calendar_df)
    assert column(new_dates_df, "date_key") == [20_020_230_312]


def test_base_keys_are_stable_across_incremental_loads(spark, medium_dir):
    raw_df = Inputs(spark, medium_dir).trips(FHVHV)
    initial_keys, final_keys = (
        dict(derive_bases(ingested_df)["base_num", "base_key"].collect())
        for ingested_df in (raw_df.filter("ingest_date < '2023-04-01'"), raw_df)
    )
    assert initial_keys.items() < final_keys.items()
