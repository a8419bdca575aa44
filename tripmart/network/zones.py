"""Graph analytics with zone lookup locations as nodes and for-hire trips as edges.

Trips are first aggregated to one row per route, so all downstream work scales with the number of
locations rather than the number of trips.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.times import SECONDS_PER_DAY
from tripmart.operators.broadcast import broadcast_if_small
from tripmart.operators.graphs import (
    find_shortest_paths,
    page_rank,
    find_connected_components,
)
from tripmart.operators.quantiles import exact_quantiles
from tripmart.plans.datasets import FHVHV
from tripmart.scratch import materialize
from tripmart.sources.dimensions import get_distinct_locations
from tripmart.sources.inputs import Inputs

# PageRank damping factor: the probability of following an edge instead of jumping to a random node.
DAMPING = 0.85


def _filter_known_routes(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Rename the endpoints to ``source`` and ``target``, and keep trips with both in ``zones``."""
    trips = trips.withColumnsRenamed(
        {"pulocationid": "source", "dolocationid": "target"}
    )
    location_ids = broadcast_if_small(zones.select("locationid"))
    for endpoint in ("source", "target"):
        trips = trips.join(location_ids.toDF(endpoint), endpoint, "left_semi")
    return trips


def _build_edges(trips: DataFrame, zones: DataFrame) -> DataFrame:
    routes = _filter_known_routes(trips, zones).groupBy("source", "target")
    return routes.agg(F.count("*").alias("weight"))


def rank_locations(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute the PageRank ``score`` and outbound and inbound trip counts per known location."""
    edges = materialize(_build_edges(trips, zones))
    scores = page_rank(get_distinct_locations(zones).toDF("node"), edges, DAMPING)
    trip_counts = (
        edges.selectExpr(
            "stack(2, source, weight, 0L, target, 0L, weight) AS (node, out, in)"
        )
        .groupBy("node")
        .agg(F.sum("out").alias("trips_out"), F.sum("in").alias("trips_in"))
    )
    ranked = scores.join(trip_counts, "node", "left").fillna(
        {"trips_out": 0, "trips_in": 0}
    )
    return ranked.withColumnRenamed("node", "locationid")


def find_markets(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Link each known location to its most frequent destination and find connected components.

    Self-loops are ignored and ties go to the lowest ID. A market's ID is its lowest location ID.
    """
    top_destinations = (
        _build_edges(trips, zones)
        .filter("source != target")
        .groupBy(F.col("source").alias("node"))
        .agg(F.expr("min_by(target, struct(-weight, target)) AS main_destination"))
    )
    nodes = materialize(
        get_distinct_locations(zones)
        .toDF("node")
        .join(top_destinations, "node", "left")
    )
    pointers = nodes.selectExpr("node", "coalesce(main_destination, node) AS target")
    components = find_connected_components(pointers)
    markets = components.groupBy("component").agg(
        F.min("node").alias("market_id"), F.count("*").alias("market_size")
    )
    assigned = nodes.join(components, "node").join(markets, "component")
    return assigned.selectExpr(
        "node AS locationid", "main_destination", "market_id", "market_size"
    )


def build_travel_time_matrix(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute all-pairs shortest travel times, using each route's median duration as edge cost."""
    valid_trips = trips.filter(F.col("trip_time").between(1, SECONDS_PER_DAY))
    interzone_trips = _filter_known_routes(valid_trips, zones).filter(
        "source != target"
    )
    medians = exact_quantiles(
        interzone_trips, ["source", "target"], "trip_time", percents=[50]
    )
    edges = materialize(medians.selectExpr("source", "target", "p50 AS cost"))
    direct_times = edges.withColumnRenamed("cost", "direct_seconds")
    return (
        find_shortest_paths(edges)
        .join(direct_times, ["source", "target"], "left")
        .selectExpr(
            "source AS from_locationid",
            "target AS to_locationid",
            "cost AS best_seconds",
            "legs",
            "direct_seconds",
        )
    )


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank locations by PageRank over the for-hire trip graph."""
    inputs = Inputs(spark, data_dir)
    return rank_locations(inputs.trips(FHVHV), inputs.zones)


def zone_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group locations into local markets by linking each to its most frequent destination."""
    inputs = Inputs(spark, data_dir)
    return find_markets(inputs.trips(FHVHV), inputs.zones)


def zone_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the travel-time matrix, using multi-hop paths if faster or no direct route exists."""
    inputs = Inputs(spark, data_dir)
    return build_travel_time_matrix(inputs.trips(FHVHV), inputs.zones)
