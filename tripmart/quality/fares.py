"""Fare quality checks: total reconciliation, payment reversals and outliers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.numbers import finite_or_null, is_finite, is_positive
from tripmart.operators.broadcast import broadcast_if_small
from tripmart.operators.quantiles import exact_quantiles
from tripmart.plans.datasets import FHVHV, GREEN, ROUTE_COLUMNS
from tripmart.scratch import materialize
from tripmart.sources.inputs import Inputs

# The components of a green trip's total_amount.
GREEN_CHARGES = GREEN.other_amounts
MIN_ROUTE_TRIPS = 5
OUTLIER_FACTOR = 2


def find_wrong_totals(trips: DataFrame) -> DataFrame:
    """Find green trips whose total is missing or differs from their charges by a cent or more."""
    charges = sum(
        F.coalesce(finite_or_null(name), F.lit(0.0)) for name in GREEN_CHARGES
    )
    total = finite_or_null("total_amount")
    difference = F.round(total - F.round(charges, 2), 2)
    # Exact rounding is slow, so skip it when both amounts are within 0.001 of the same cent.
    nearest_cent = F.rint(total * 100) / 100
    is_close = (F.abs(total - nearest_cent) < 0.001) & (
        F.abs(charges - nearest_cent) < 0.001
    )
    return trips.filter(total.isNull() | (~is_close & (difference != 0))).select(
        "vendorid",
        "lpep_pickup_datetime",
        "pulocationid",
        total.alias("total_amount"),
        F.round(charges, 2).alias("charges"),
        difference.alias("difference"),
    )


def net_reversals(trips: DataFrame) -> DataFrame:
    """Net negative green totals against positive totals of the same trip and absolute amount.

    Each reversal cancels at most one charge, so counting both avoids pairing individual rows.
    """
    payments = (
        trips.filter(is_finite("total_amount") & (F.col("total_amount") != 0))
        .groupBy(*GREEN.identity, F.abs("total_amount").alias("amount"))
        .agg(
            F.expr("count_if(total_amount > 0) AS charges"),
            F.expr("count_if(total_amount < 0) AS reversals"),
        )
    )
    return payments.filter("reversals > 0").selectExpr(
        "*",
        "least(charges, reversals) AS cancelled",
        "greatest(reversals - charges, 0) AS open_reversals",
        "amount * (charges - reversals) AS net_amount",
    )


def find_fare_outliers(
    trips: DataFrame, factor: float = OUTLIER_FACTOR, min_trips: int = MIN_ROUTE_TRIPS
) -> DataFrame:
    """Find for-hire trips whose fare is over ``factor`` times above or below the route median."""
    valid_trips = trips.dropna(subset=list(ROUTE_COLUMNS)).filter(
        is_positive(FHVHV.fare)
    )
    medians = materialize(
        exact_quantiles(valid_trips, ROUTE_COLUMNS, FHVHV.fare, percents=[50])
        .filter(F.col("group_size") >= min_trips)
        .selectExpr(*ROUTE_COLUMNS, "group_size AS route_trips", "p50 AS median_fare")
    )
    fare = F.col(FHVHV.fare)
    median = F.col("median_fare")
    direction = F.when(fare > median * factor, "high").when(
        fare < median / factor, "low"
    )
    return (
        valid_trips.join(broadcast_if_small(medians), list(ROUTE_COLUMNS))
        .select(
            *ROUTE_COLUMNS,
            "hvfhs_license_num",
            "pickup_datetime",
            fare,
            "route_trips",
            median,
            direction.alias("direction"),
        )
        .filter("direction IS NOT NULL")
    )


def green_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the green trips whose total is not the sum of their charges."""
    return find_wrong_totals(Inputs(spark, data_dir).trips(GREEN))


def green_reversal_netting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net green payment reversals against their charges, and report unmatched reversals."""
    return net_reversals(Inputs(spark, data_dir).trips(GREEN))


def route_fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the for-hire trips that cost over twice or under half their route's median fare."""
    return find_fare_outliers(Inputs(spark, data_dir).trips(FHVHV))
