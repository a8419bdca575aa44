"""Origin-destination reports and fare comparisons by route."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.functions.numbers import is_positive, positive_or_null
from tripmart.operators.lookups import attach_zone_attribute
from tripmart.plans.datasets import FHVHV, GREEN, ROUTE_KEYS, FramesByDataset, Dataset
from tripmart.plans.facts import conform_facts
from tripmart.sources.inputs import Inputs

TOP_DESTINATIONS = 3

_PICKUP_KEY, _DROPOFF_KEY = ROUTE_KEYS


def compute_borough_flows(facts: FramesByDataset, zones: DataFrame) -> DataFrame:
    """Compute trip count, share of origin trips and mean miles per service and borough pair."""
    trips = conform_facts(facts)
    trips = attach_zone_attribute(
        trips, zones, _PICKUP_KEY, "borough", "pickup_borough"
    )
    trips = attach_zone_attribute(
        trips, zones, _DROPOFF_KEY, "borough", "dropoff_borough"
    )
    flows = trips.groupBy("dataset", "pickup_borough", "dropoff_borough").agg(
        F.count("*").alias("trips"),
        F.avg(positive_or_null("miles")).alias("mean_miles"),
    )
    return flows.selectExpr(
        "* EXCEPT (mean_miles)",
        "trips / sum(trips) OVER (PARTITION BY dataset, pickup_borough) AS origin_share",
        "mean_miles",
    )


def find_top_destinations(
    facts: FramesByDataset, zones: DataFrame, top_n: int = TOP_DESTINATIONS
) -> DataFrame:
    """Return the ``top_n`` most frequent destinations per service and pickup zone.

    Ties are broken by the lowest drop-off key.
    """
    route_counts = (
        conform_facts(facts)
        .groupBy("dataset", *ROUTE_KEYS)
        .agg(F.count("*").alias("trips"))
    )
    rank_window = Window.partitionBy("dataset", _PICKUP_KEY).orderBy(
        F.desc("trips"), _DROPOFF_KEY
    )
    ranked = route_counts.withColumn("place", F.row_number().over(rank_window)).filter(
        F.col("place") <= top_n
    )
    ranked = attach_zone_attribute(
        ranked, zones, _PICKUP_KEY, "zone_name", "pickup_zone"
    )
    ranked = attach_zone_attribute(
        ranked, zones, _DROPOFF_KEY, "zone_name", "dropoff_zone"
    )
    return ranked.select(
        "dataset",
        _PICKUP_KEY,
        "place",
        _DROPOFF_KEY,
        "pickup_zone",
        "dropoff_zone",
        "trips",
    )


def compare_route_fares(green_fact: DataFrame, fhvhv_fact: DataFrame) -> DataFrame:
    """Compute each service's mean positive fare, and their ratio, on routes that both serve."""

    def compute_mean_fares(fact: DataFrame, dataset: Dataset) -> DataFrame:
        return (
            fact.filter(is_positive(dataset.fare))
            .groupBy(*(F.col(key).alias(key) for key in ROUTE_KEYS))
            .agg(
                F.count("*").alias(f"{dataset.name}_rows"),
                F.avg(dataset.fare).alias(f"{dataset.name}_mean_fare"),
            )
        )

    common_routes = compute_mean_fares(green_fact, GREEN).join(
        compute_mean_fares(fhvhv_fact, FHVHV), list(ROUTE_KEYS)
    )
    return common_routes.selectExpr(
        *ROUTE_KEYS,
        "green_rows",
        "fhvhv_rows",
        "green_mean_fare",
        "fhvhv_mean_fare",
        "fhvhv_mean_fare / green_mean_fare AS fare_ratio",
    )


def borough_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report counts, shares and mean distance of the trips between boroughs, for each service."""
    inputs = Inputs(spark, data_dir)
    return compute_borough_flows(inputs.all_facts(), inputs.zones)


def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the three most frequent destinations per pickup zone and service."""
    inputs = Inputs(spark, data_dir)
    return find_top_destinations(inputs.all_facts(), inputs.zones)


def route_fare_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mean fares of green taxis and for-hire vehicles by route."""
    inputs = Inputs(spark, data_dir)
    return compare_route_fares(inputs.fact(GREEN), inputs.fact(FHVHV))
