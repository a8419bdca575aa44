"""Check that deterministic jobs match their reference SQL and use no cross joins or Python UDFs."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter

from tests.comparing import assert_matches_sql, get_physical_plan
from tripmart.job_index import JOBS
from tripmart.sql_files import load_sql

STATEMENTS = {
    "green_fact": "jobs/green_fact",
    "fhvhv_fact": "jobs/fhvhv_fact",
    "green_end_to_end": "jobs/green_table",
    "fhvhv_end_to_end": "jobs/fhvhv_table",
    "run_all_datasets": "jobs/run_summary",
    "restart_after_stop": "jobs/restart_steps",
    "landing_day_read": "jobs/newest_landing",
    "monthly_incremental_load": "jobs/latest_delivery_fact",
    "trip_upsert": "jobs/current_trips",
    "conformed_trips": "jobs/conformed_trips",
    "reject_replay": "jobs/recovered_trips",
    "csv_type_inference": "sources/csv_column_types",
    "green_stage_load": "staging/loaded_green_records",
    "fhvhv_stage_load": "staging/loaded_fhvhv_records",
    "full_refresh_runs": "staging/refresh_outcomes",
    "stage_file_listing": "staging/stage_files",
    "stage_repeated_records": "staging/repeated_records",
    "stage_field_drift": "staging/field_counts",
    "staged_key_orphans": "staging/orphan_keys",
    "dimension_bundle": "dimensions/dimension_members",
    "zone_dim_upsert": "dimensions/edited_zones",
    "zone_history": "dimensions/zone_versions",
    "base_dimension": "dimensions/dispatch_bases",
    "green_rejects": "quality/green_outcomes",
    "fhvhv_rejects": "quality/fhvhv_outcomes",
    "unmatched_lookup_values": "quality/unmatched_values",
    "dim_key_dups": "quality/repeated_members",
    "lookup_match_rates": "quality/monthly_match_rates",
    "lookup_outages": "quality/outages",
    "load_reconciliation": "quality/reconciled_months",
    "raw_column_profile": "quality/column_profiles",
    "monthly_value_drift": "quality/stability_indexes",
    "delivery_diff": "quality/delivery_changes",
    "restated_amounts": "quality/restatements",
    "repeated_trips": "quality/repeated_trips",
    "late_trips": "quality/trips_by_lateness",
    "feed_gaps": "quality/feed_gaps",
    "trip_plausibility": "quality/plausibility_failures",
    "reported_duration_check": "quality/duration_verdicts",
    "green_total_check": "quality/wrong_totals",
    "green_reversal_netting": "quality/netted_reversals",
    "route_fare_outliers": "quality/fare_outliers",
    "daily_trip_trend": "reports/daily_trend",
    "zone_hour_balance": "reports/hourly_balance",
    "pickups_by_zone_version": "reports/pickups_as_of",
    "peak_concurrent_trips": "reports/daily_peaks",
    "borough_flows": "reports/borough_flows",
    "top_routes": "reports/top_destinations",
    "route_fare_comparison": "reports/route_fares",
    "green_revenue_cube": "reports/revenue_cube",
    "license_market_share": "reports/market_shares",
    "wait_time_percentiles": "reports/waiting_times",
    "shared_and_wav_service": "reports/request_fulfilment",
    "labelled_green_trips": "reports/labelled_green_fact",
    "labelled_fhvhv_trips": "reports/labelled_fhvhv_fact",
    "approx_heavy_routes": "reports/heavy_routes",
    "stream_green_fact": "jobs/green_fact",
    "stream_distinct_trips": "streaming/distinct_trips",
    "stream_latest_delivery": "streaming/latest_daily_totals",
    "stream_zone_hourly_demand": "streaming/hourly_demand",
    "stream_reject_monitor": "streaming/reject_status",
    "zone_markets": "network/local_markets",
    "stage_validation": "staging/record_faults",
    "calendar_extension": "dimensions/missing_days",
}
# These columns have implementation-defined values and are covered by other tests.
IGNORED_COLUMNS = {"stage_validation": ["message"], "calendar_extension": ["date_key"]}


def assert_efficient_plan(df):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", get_physical_plan(df)
    )


def compare_with_sql(spark, data_dir, name):
    result_df = JOBS[name](spark, data_dir).drop(*IGNORED_COLUMNS.get(name, []))
    assert_matches_sql(result_df, data_dir, load_sql(STATEMENTS[name]))
    assert_efficient_plan(result_df)


@pytest.fixture(scope="module", autouse=True)
def inspected_writes():
    """Check the plan of every write, since jobs that write return only a scan of their output."""
    original_init = DataFrameWriter.__init__

    def init_with_plan_check(writer, df):
        assert_efficient_plan(df)
        original_init(writer, df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "__init__", init_with_plan_check)
        yield


@pytest.fixture(scope="module")
def comparisons(spark, data_dir, request):
    """Run the selected comparisons concurrently, since each job uses one core on small tables."""
    selected_tests = (
        item for item in request.session.items if item.module is request.module
    )
    job_names = dict.fromkeys(item.callspec.params["name"] for item in selected_tests)
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(compare_with_sql, spark, data_dir, name)
            for name in job_names
        }


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_reference_sql(comparisons, name):
    comparisons[name].result()
