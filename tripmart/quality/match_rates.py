"""Monthly lookup match rates and outage detection for provider feeds."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.functions.times import day_of
from tripmart.operators.lookups import count_matches
from tripmart.plans.datasets import Dataset
from tripmart.plans.facts import union_datasets
from tripmart.sources.code_lists import CODE_LISTS
from tripmart.sources.dimensions import Dimensions
from tripmart.sources.inputs import Inputs

# An outage day needs at least MIN_OUTAGE_TRIPS unmatched trips and an unmatched rate at least
# MIN_EXCESS_SHARE above the provider's baseline. The landing threshold is lower because one
# ingest date covers a month of trips, which dilutes the failures.
MIN_OUTAGE_TRIPS = 5
MIN_EXCESS_SHARE = {"pickup": 0.3, "landing": 0.03}


def _aggregate_lookup_matches(
    match_counts: DataFrame, dataset: Dataset, *group_cols: Column | str
) -> DataFrame:
    """Count total, unmatched and multi-match trips per group and lookup."""
    stats_sql = ", ".join(f"""struct(
            '{lookup.name}' AS lookup_name,
            {lookup.required} AS drops_trips,
            count(*) AS trips,
            count_if({lookup.matches} = 0) AS unmatched,
            count_if({lookup.matches} > 1) AS multiplied
        )""" for lookup in dataset.lookups)
    group_stats = match_counts.groupBy(*group_cols).agg(
        F.expr(f"array({stats_sql}) AS tallies")
    )
    return group_stats.selectExpr("* EXCEPT (tallies)", "inline(tallies)")


def monthly_match_rates(
    trips: DataFrame, dataset: Dataset, dimensions: Dimensions
) -> DataFrame:
    """Compute match counts and rates per source month, evaluating each lookup independently."""
    match_counts = count_matches(trips, dataset.lookups, dimensions)
    match_stats = _aggregate_lookup_matches(match_counts, dataset, "source_month")
    return match_stats.selectExpr("*", "1 - unmatched / trips AS match_rate")


def find_outages(
    trips: DataFrame, dataset: Dataset, dimensions: Dimensions
) -> DataFrame:
    """Find consecutive days when a provider's lookup failure rate is far above its daily median.

    Trips are grouped by pickup date (``dated_by`` is ``pickup``). That is not possible when the
    pickup date or provider is itself unmatched, so those two lookups use the ingest date instead
    (``dated_by`` is ``landing``). The provider lookup is evaluated over all trips and reported
    with a null ``provider_key``.

    A field that a provider always omits is not an outage. Window functions run on daily
    aggregates rather than individual trips.
    """
    provider_lookup = dataset.provider
    pickup_lookup = dataset.lookup("pickup_date")
    provider_key = F.expr(
        CODE_LISTS[provider_lookup.dimension].key_of(provider_lookup.column)
    )
    pickup_day = F.when(F.col(pickup_lookup.matches) > 0, day_of(dataset.pickup_time))
    group_cols = (
        provider_key.alias("provider_key"),
        pickup_day.alias("day"),
        "ingest_date",
    )
    match_stats = _aggregate_lookup_matches(
        count_matches(trips, dataset.lookups, dimensions), dataset, *group_cols
    )

    is_provider_lookup = F.col("lookup_name") == provider_lookup.name
    uses_ingest_date = F.col("lookup_name").isin(
        provider_lookup.name, pickup_lookup.name
    )
    daily_stats = (
        match_stats.filter(is_provider_lookup | F.col("provider_key").isNotNull())
        .groupBy(
            F.when(~is_provider_lookup, F.col("provider_key")).alias("provider_key"),
            "lookup_name",
            F.when(uses_ingest_date, F.col("ingest_date"))
            .otherwise(F.col("day"))
            .alias("day"),
        )
        .agg(F.sum("trips").alias("trips"), F.sum("unmatched").alias("unmatched"))
        .filter("day IS NOT NULL")
        .withColumn("dated_by", F.when(uses_ingest_date, "landing").otherwise("pickup"))
    )

    feed_window = Window.partitionBy("provider_key", "lookup_name")
    median_share = F.expr(
        "percentile_disc(0.5) WITHIN GROUP (ORDER BY unmatched / trips)"
    )
    min_excess = F.when(uses_ingest_date, MIN_EXCESS_SHARE["landing"]).otherwise(
        MIN_EXCESS_SHARE["pickup"]
    )
    outage_days = (
        daily_stats.withColumn("usual_share", median_share.over(feed_window))
        .filter(F.col("unmatched") >= MIN_OUTAGE_TRIPS)
        .filter(F.expr("unmatched / trips - usual_share") >= min_excess)
    )
    # Gaps and islands: the date minus the row number is constant across consecutive days.
    island_id = F.unix_date("day") - F.row_number().over(feed_window.orderBy("day"))
    return (
        outage_days.withColumn("run", island_id)
        .groupBy("provider_key", "lookup_name", "dated_by", "run")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.sum("trips").alias("trips"),
            F.sum("unmatched").alias("unmatched"),
            F.max("usual_share").alias("usual_share"),
        )
        .drop("run")
    )


def lookup_match_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report match rates and unmatched and multi-match trip counts for all fifteen lookups."""
    inputs = Inputs(spark, data_dir)
    return union_datasets(inputs.all_trips(), monthly_match_rates, inputs.dimensions)


def lookup_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a provider's codes, locations or times suddenly stopped matching."""
    inputs = Inputs(spark, data_dir)
    return union_datasets(inputs.all_trips(), find_outages, inputs.dimensions)
