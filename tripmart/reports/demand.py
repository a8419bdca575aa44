"""Trip demand reports by time and location."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.dimensions.zone_edits import build_zone_history
from tripmart.functions.numbers import round_to_cents, finite_or_null
from tripmart.functions.times import day_of, hour_of, iso_weekday, month_of
from tripmart.operators.timelines import compute_daily_peak_concurrency
from tripmart.plans.datasets import FHVHV, FramesByDataset
from tripmart.plans.facts import conform_facts
from tripmart.sources.code_lists import HAS_KNOWN_LICENSE
from tripmart.sources.inputs import Inputs


def compute_daily_trend(facts: FramesByDataset, calendar: DataFrame) -> DataFrame:
    """Compute daily trips, fares, rolling 7-day trips and week-over-week change per service.

    Windows use date ranges rather than row offsets, so gaps in the calendar do not widen them.
    """
    totals_by_date_key = (
        conform_facts(facts)
        .groupBy("dataset", F.col("pickup_date_key").alias("date_key"))
        .agg(F.count("*").alias("trips"), F.sum(finite_or_null("fare")).alias("fare"))
    )
    dataset_names = F.explode(F.lit([dataset.name for dataset in facts]))
    daily_totals = (
        calendar.filter("full_date IS NOT NULL")
        .withColumn("dataset", dataset_names)
        .join(totals_by_date_key, ["dataset", "date_key"], "left")
        .groupBy("dataset", "full_date")
        .agg(
            F.expr("coalesce(sum(trips), 0) AS trips"),
            round_to_cents(F.sum("fare")).alias("fare"),
        )
    )
    window = Window.partitionBy("dataset").orderBy(F.unix_date("full_date"))
    return daily_totals.select(
        "*",
        F.sum("trips").over(window.rangeBetween(-6, 0)).alias("trips_7d"),
        (F.col("trips") - F.sum("trips").over(window.rangeBetween(-7, -7))).alias(
            "week_change"
        ),
    )


def compute_hourly_zone_balance(facts: FramesByDataset) -> DataFrame:
    """Count pickups and drop-offs by the zone and hour of the week in which each event occurred."""
    events = conform_facts(facts).selectExpr("""stack(
            2,
            pick_up_location_key, pickup_datetime, true,
            drop_off_location_key, dropoff_datetime, false
        ) AS (taxi_zone_key, event_time, is_pickup)""")
    return (
        events.filter("event_time IS NOT NULL")
        .groupBy(
            "taxi_zone_key",
            iso_weekday("event_time").alias("iso_weekday"),
            hour_of("event_time").alias("hour_of_day"),
        )
        .agg(
            F.expr("count_if(is_pickup) AS pickups"),
            F.expr("count_if(NOT is_pickup) AS dropoffs"),
        )
        .selectExpr("*", "dropoffs - pickups AS net_inflow")
    )


def count_pickups_as_of(trips: DataFrame, zone_history: DataFrame) -> DataFrame:
    """Aggregate monthly for-hire pickups by borough and service zone as of the pickup date.

    Trips are pre-aggregated by location and day, so the range join only processes daily totals.
    """
    daily_totals = (
        trips.filter("pickup_datetime IS NOT NULL")
        .groupBy("pulocationid", day_of("pickup_datetime").alias("day"))
        .agg(
            F.count("*").alias("trips"), F.sum(finite_or_null(FHVHV.fare)).alias("fare")
        )
    )
    as_of_condition = F.expr("""pulocationid = locationid
        AND (valid_from IS NULL OR valid_from <= day)
        AND (valid_to IS NULL OR day < valid_to)""")
    return (
        daily_totals.join(zone_history, as_of_condition, "left")
        .groupBy(month_of("day").alias("pickup_month"), "borough", "service_zone")
        .agg(F.sum("trips").alias("trips"), round_to_cents(F.sum("fare")).alias("fare"))
    )


def compute_peak_concurrency_by_operator(trips: DataFrame) -> DataFrame:
    """Compute each known license's daily peak of concurrent trips and when it was first reached."""
    peaks = compute_daily_peak_concurrency(
        trips.filter(HAS_KNOWN_LICENSE),
        "hvfhs_license_num",
        "pickup_datetime",
        "dropoff_datetime",
    )
    return peaks.withColumnsRenamed({"day": "service_date", "peak": "peak_trips"})


def daily_trip_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trips and fares per calendar day and service, with the week-over-week trip change."""
    inputs = Inputs(spark, data_dir)
    return compute_daily_trend(inputs.all_facts(), inputs.calendar)


def zone_hour_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report net vehicle inflow per zone and hour of the week, across both services."""
    return compute_hourly_zone_balance(Inputs(spark, data_dir).all_facts())


def pickups_by_zone_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report for-hire pickups by borough and service zone as of the pickup date."""
    inputs = Inputs(spark, data_dir)
    return count_pickups_as_of(
        inputs.trips(FHVHV), build_zone_history(inputs.zones, inputs.zone_changes)
    )


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each operator's daily peak of concurrent trips, a proxy for required fleet size."""
    return compute_peak_concurrency_by_operator(Inputs(spark, data_dir).trips(FHVHV))
