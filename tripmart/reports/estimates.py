"""Approximate aggregations that accept a small, known error to run in a single cheap pass."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.numbers import is_finite
from tripmart.plans.datasets import FHVHV, ROUTE_COLUMNS, FramesByDataset, Dataset
from tripmart.plans.facts import union_datasets
from tripmart.schemas import union_all
from tripmart.scratch import create_scratch_folder
from tripmart.sinks.folders import overwrite_folder
from tripmart.sources.inputs import Inputs

# 2**14 registers: at most 16 kB per sketch, with a standard error of 0.8%.
SKETCH_PRECISION = 14
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
FARE_PERCENTS = (50, 90, 99)
HEAVY_ROUTE_SHARE = 0.002


def sketch_routes(trips: DataFrame) -> DataFrame:
    """Count trips and build a HyperLogLog sketch of routes per dispatch base and source month."""
    return (
        trips.dropna(subset=["dispatching_base_num", *ROUTE_COLUMNS])
        .groupBy("dispatching_base_num", "source_month")
        .agg(
            F.count("*").alias("trips"),
            F.hll_sketch_agg(F.xxhash64(*ROUTE_COLUMNS), SKETCH_PRECISION).alias(
                "sketch"
            ),
        )
    )


def estimate_route_counts(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate each base's distinct routes per month and overall (null month)."""
    base_col = "dispatching_base_num"
    month_col = "source_month"
    return sketches.groupingSets(
        [[base_col, month_col], [base_col]], base_col, month_col
    ).agg(
        F.sum("trips").alias("trips"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("routes"),
    )


def estimate_fare_quantiles(trips: DataFrame, dataset: Dataset) -> DataFrame:
    """Estimate the median and upper fare percentiles per pickup location."""
    probabilities = [percent / 100 for percent in FARE_PERCENTS]
    quantiles = F.percentile_approx(dataset.fare, probabilities, QUANTILE_ACCURACY)
    return (
        trips.filter(F.isnotnull("pulocationid") & is_finite(dataset.fare))
        .groupBy("pulocationid")
        .agg(
            F.count("*").alias("trips"),
            *(quantiles[i].alias(f"p{p}_fare") for i, p in enumerate(FARE_PERCENTS)),
        )
    )


def find_heavy_routes(
    trips: FramesByDataset, min_share: float = HEAVY_ROUTE_SHARE
) -> DataFrame:
    """Return the heavy-hitter routes with at least ``min_share`` of trips across all services.

    Each task needs one counter per route, which takes no more memory than a frequency sketch of
    this accuracy. The counts are therefore exact, at no extra cost.
    """
    routes = union_all(df.select(*ROUTE_COLUMNS) for df in trips.values()).dropna()
    counts = routes.groupBy(*ROUTE_COLUMNS).agg(F.count("*").alias("estimated_trips"))
    with_total = counts.withColumn(
        "all_trips", counts.agg(F.sum("estimated_trips")).scalar()
    )
    return with_total.filter(F.col("estimated_trips") / F.col("all_trips") >= min_share)


def approx_distinct_routes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write route sketches per dispatch base and month, and estimate distinct routes from them."""
    sketches = sketch_routes(Inputs(spark, data_dir).trips(FHVHV))
    written_sketches = overwrite_folder(
        sketches, f"{out_dir or create_scratch_folder(spark)}/route_sketches"
    )
    return estimate_route_counts(written_sketches)


def approx_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper fare percentiles per pickup location and service."""
    return union_datasets(Inputs(spark, data_dir).all_trips(), estimate_fare_quantiles)


def approx_heavy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the routes that account for at least 0.2% of all trips."""
    return find_heavy_routes(Inputs(spark, data_dir).all_trips())
