"""Registry of the jobs that run on a data directory, keyed by name.

Each job takes a SparkSession and the input table directory, and returns a DataFrame.
Jobs that write output also take an ``out_dir``, which defaults to a scratch directory.
"""

from tripmart.dimensions import bases, bundle, calendar, zone_edits
from tripmart.jobs import (
    current_trips,
    fact_build,
    fact_layouts,
    full_run,
    monthly_load,
    newest_landing,
    replay,
    restart_drill,
)
from tripmart.models import anomalies, fare_rates, tips, trip_time, zone_demand
from tripmart.network import zones
from tripmart.quality import (
    deliveries,
    drift,
    durations,
    fares,
    lookup_audits,
    match_rates,
    plausibility,
    profile,
    reconciliation,
    rejects,
    republications,
)
from tripmart.reports import demand, estimates, extracts, revenue, routes, service
from tripmart.sources import csv_inference
from tripmart.staging import inspection, loads
from tripmart.streaming import appends, totals

_ALL_JOBS = (
    fact_build.green_fact,
    fact_build.fhvhv_fact,
    full_run.green_end_to_end,
    full_run.fhvhv_end_to_end,
    full_run.run_all_datasets,
    restart_drill.restart_after_stop,
    newest_landing.landing_day_read,
    monthly_load.monthly_incremental_load,
    current_trips.trip_upsert,
    fact_layouts.partitioned_fact_write,
    fact_layouts.conformed_trips,
    replay.reject_replay,
    csv_inference.csv_type_inference,
    loads.green_stage_load,
    loads.fhvhv_stage_load,
    loads.full_refresh_runs,
    inspection.stage_validation,
    inspection.stage_file_listing,
    inspection.stage_repeated_records,
    inspection.stage_field_drift,
    inspection.staged_key_orphans,
    bundle.dimension_bundle,
    zone_edits.zone_dim_upsert,
    zone_edits.zone_history,
    calendar.calendar_extension,
    bases.base_dimension,
    rejects.green_rejects,
    rejects.fhvhv_rejects,
    lookup_audits.unmatched_lookup_values,
    lookup_audits.dim_key_dups,
    match_rates.lookup_match_rates,
    match_rates.lookup_outages,
    reconciliation.load_reconciliation,
    profile.raw_column_profile,
    drift.monthly_value_drift,
    republications.delivery_diff,
    republications.restated_amounts,
    deliveries.repeated_trips,
    deliveries.late_trips,
    deliveries.feed_gaps,
    plausibility.trip_plausibility,
    durations.reported_duration_check,
    fares.green_total_check,
    fares.green_reversal_netting,
    fares.route_fare_outliers,
    demand.daily_trip_trend,
    demand.zone_hour_balance,
    demand.pickups_by_zone_version,
    demand.peak_concurrent_trips,
    routes.borough_flows,
    routes.top_routes,
    routes.route_fare_comparison,
    revenue.green_revenue_cube,
    revenue.license_market_share,
    service.wait_time_percentiles,
    service.shared_and_wav_service,
    extracts.labelled_green_trips,
    extracts.labelled_fhvhv_trips,
    estimates.approx_distinct_routes,
    estimates.approx_fare_quantiles,
    estimates.approx_heavy_routes,
    appends.stream_green_fact,
    appends.stream_distinct_trips,
    totals.stream_latest_delivery,
    totals.stream_zone_hourly_demand,
    totals.stream_reject_monitor,
    zones.zone_flow_rank,
    zones.zone_markets,
    zones.zone_travel_times,
    fare_rates.fare_rate_fit,
    trip_time.trip_time_model,
    tips.tip_model,
    zone_demand.zone_demand_forecast,
    zone_demand.zone_demand_clusters,
    anomalies.trip_anomaly_scores,
)

JOBS = {job.__name__: job for job in _ALL_JOBS}
