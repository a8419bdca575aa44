"""Demand forecasting and hourly profile clustering for pickup locations."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.functions.times import day_of, hour_of
from tripmart.models.features import HOLDOUT_START
from tripmart.operators.clustering import k_means
from tripmart.plans.datasets import DELIVERY_COLUMNS, FHVHV
from tripmart.scratch import materialize
from tripmart.sources.dimensions import get_distinct_locations
from tripmart.sources.inputs import Inputs

FORECAST_WEEKS = 4
DEMAND_CLUSTERS = 4

# Lookback window for the citywide level. Growth compares it with the preceding window.
_LEVEL_WEEKS = 6
# Faster growth is more likely a change in data coverage than a lasting trend.
_MAX_WEEKLY_GROWTH = 0.02
# Weekly exponential decay factor used to estimate a location's share of citywide demand.
_WEEKLY_DECAY = 0.93
# Smoothing pseudo-counts: above roughly this many trips, the finer estimate outweighs the coarser.
_PRIOR_TRIPS = {"is_weekend": 10, "weekday": 200}


def daily_demand(trips: DataFrame) -> DataFrame:
    """Count pickups per ``locationid`` and ``day`` in the latest delivery of each source month."""
    counts = trips.groupBy(
        *DELIVERY_COLUMNS,
        F.col("pulocationid").alias("locationid"),
        day_of("pickup_datetime").alias("day"),
    ).count()
    latest_deliveries = trips.groupBy("source_month").agg(
        F.max("ingest_date").alias("ingest_date")
    )
    latest_counts = counts.dropna().join(
        latest_deliveries, list(DELIVERY_COLUMNS), "left_semi"
    )
    return latest_counts.groupBy("locationid", "day").agg(F.sum("count").alias("trips"))


def _estimate_city_trend(city_daily: DataFrame) -> DataFrame:
    """Estimate each weekday's citywide ``level`` in the latest week, and the weekly ``growth``.

    Both use medians to be robust to holidays and outages.
    """
    weekday_window = Window.partitionBy("weekday").orderBy("weeks_back")
    lagged_trips = F.first("trips").over(
        weekday_window.rangeBetween(_LEVEL_WEEKS, _LEVEL_WEEKS)
    )
    rate = F.ln(F.col("trips") / lagged_trips) / _LEVEL_WEEKS
    recent = city_daily.withColumn("rate", rate).filter(
        F.col("weeks_back") < _LEVEL_WEEKS
    )
    growth = recent.selectExpr(
        f"least(greatest(coalesce(median(rate), 0), -{_MAX_WEEKLY_GROWTH}), {_MAX_WEEKLY_GROWTH})"
    )
    return (
        recent.withColumn("growth", growth.scalar())
        .groupBy("weekday")
        .agg(
            F.expr("median(trips * exp(growth * weeks_back)) AS level"),
            F.expr("max(growth) AS growth"),
        )
    )


def fit_weekday_forecast(demand: DataFrame, start: date) -> DataFrame:
    """Estimate baseline ``usual_trips`` and ``growth`` per location and weekday before ``start``.

    The baseline is the citywide weekday level times the location's share. Shares are estimated
    hierarchically (whole week, then workday or weekend, then day of week), with each level shrunk
    toward the previous one when the location has few trips.
    """
    history = demand.filter(f"day < DATE '{start}'").selectExpr(
        "*",
        "weekday(day) AS weekday",
        f"(datediff(DATE '{start}', day) - 1) DIV 7 AS weeks_back",
    )
    decayed_sum = F.sum(F.col("trips") * F.pow(_WEEKLY_DECAY, "weeks_back"))
    city_daily = history.groupBy("weekday", "weeks_back").agg(
        F.sum("trips").alias("trips")
    )
    city_totals = city_daily.groupBy("weekday").agg(decayed_sum.alias("city_trips"))
    location_totals = history.groupBy("locationid", "weekday").agg(
        decayed_sum.alias("own_trips")
    )
    location_weekdays = (
        location_totals.select("locationid")
        .distinct()
        .selectExpr("locationid", "explode(sequence(0, 6)) AS weekday")
        .join(location_totals, ["locationid", "weekday"], "left")
        .join(
            city_totals.join(_estimate_city_trend(city_daily), "weekday", "left"),
            "weekday",
        )
        .fillna({"own_trips": 0})
        .withColumn("is_weekend", F.col("weekday") >= 5)
    )

    by_location = Window.partitionBy("locationid")
    share = F.try_divide(
        F.sum("own_trips").over(by_location), F.sum("city_trips").over(by_location)
    )
    for period, prior_trips in _PRIOR_TRIPS.items():
        by_period = Window.partitionBy("locationid", period)
        observed = F.sum("own_trips").over(by_period)
        expected = share * F.sum("city_trips").over(by_period)
        share = share * (observed + prior_trips) / (expected + prior_trips)
    baseline = (share * F.col("level")).alias("usual_trips")
    return location_weekdays.select("locationid", "weekday", baseline, "growth")


def forecast_demand(
    trips: DataFrame, zones: DataFrame, start: date, weeks: int = FORECAST_WEEKS
) -> DataFrame:
    """Forecast daily pickups from ``start`` for each location in ``zones``.

    The output also includes actual counts and a seasonal naive forecast from the last training week.
    """
    demand = materialize(daily_demand(trips))
    date_spine = (
        get_distinct_locations(zones)
        .selectExpr(
            "locationid", f"explode(sequence(0, {7 * weeks - 1})) AS days_ahead"
        )
        .selectExpr("*", f"date_add(DATE '{start}', days_ahead) AS day")
        .withColumn("weekday", F.weekday("day"))
    )
    last_week = demand.filter(
        f"datediff(DATE '{start}', day) BETWEEN 1 AND 7"
    ).selectExpr("locationid", "weekday(day) AS weekday", "trips AS naive_trips")
    return (
        date_spine.join(demand, ["locationid", "day"], "left")
        .join(last_week, ["locationid", "weekday"], "left")
        .join(fit_weekday_forecast(demand, start), ["locationid", "weekday"], "left")
        .selectExpr(
            "locationid",
            "day AS pickup_date",
            "coalesce(trips, 0) AS actual_trips",
            "coalesce(naive_trips, 0) AS naive_trips",
            "coalesce(usual_trips * exp(growth * (days_ahead DIV 7 + 1)), 0) AS forecast_trips",
        )
    )


def cluster_by_hourly_profile(
    trips: DataFrame, clusters: int = DEMAND_CLUSTERS
) -> DataFrame:
    """Cluster pickup locations by their hour-of-day pickup distribution.

    Each cluster's ID is its lowest location ID. Seeding is weighted toward high-volume locations
    because low-volume profiles are noisy.
    """
    hourly_counts = (
        trips.dropna(subset=["pulocationid", "pickup_datetime"])
        .groupBy("pulocationid", hour_of("pickup_datetime").alias("hour"))
        .count()
    )
    shares = ", ".join(
        f"sum(IF(hour = {hour}, count, 0)) / sum(count)" for hour in range(24)
    )
    profiles = hourly_counts.groupBy("pulocationid").agg(
        F.expr("sum(count) AS trips"),
        F.expr("sqrt(least(sum(count), 1000)) AS seed_weight"),
        F.expr(f"array({shares}) AS point"),
    )
    assignments = k_means(materialize(profiles), dimensions=24, clusters=clusters)
    cluster_ids = assignments.groupBy("cluster").agg(
        F.min("pulocationid").alias("cluster_id")
    )
    return assignments.join(cluster_ids, "cluster").select(
        "pulocationid", "trips", "cluster_id", "distance"
    )


def zone_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    start: date = HOLDOUT_START,
    weeks: int = FORECAST_WEEKS,
) -> DataFrame:
    """Return forecast and actual daily for-hire pickups per location, for four weeks by default."""
    inputs = Inputs(spark, data_dir)
    return forecast_demand(inputs.trips(FHVHV), inputs.zones, start, weeks)


def zone_demand_clusters(
    spark: SparkSession, data_dir: str, clusters: int = DEMAND_CLUSTERS
) -> DataFrame:
    """Cluster pickup locations by hourly demand profile, such as morning or night peaks."""
    return cluster_by_hourly_profile(Inputs(spark, data_dir).trips(FHVHV), clusters)
