"""Revenue and market share reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.numbers import round_to_cents, finite_or_null, is_finite
from tripmart.plans.datasets import FHVHV, GREEN
from tripmart.reports.service import group_by_month_and_license
from tripmart.sources.inputs import Inputs

_CUBE_KEYS = ("vendor_key", "trip_type_key", "rate_code_key", "payment_type_key")
_CUBE_AMOUNTS = {"fare": "fare_amount", "tips": "tip_amount", "total": "total_amount"}


def build_revenue_cube(green_fact: DataFrame) -> DataFrame:
    """Build a cube of trips and revenue over the four code keys; a null key marks a subtotal.

    The fact table is pre-aggregated to at most 144 rows, so the cube's 16x expansion stays small.
    """
    base_totals = green_fact.groupBy(
        *(F.col(key).alias(key) for key in _CUBE_KEYS)
    ).agg(
        F.count("*").alias("trips"),
        *(
            F.sum(finite_or_null(column)).alias(name)
            for name, column in _CUBE_AMOUNTS.items()
        ),
    )
    return base_totals.cube(*_CUBE_KEYS).agg(
        F.sum("trips").alias("trips"),
        *(round_to_cents(F.sum(name)).alias(name) for name in _CUBE_AMOUNTS),
    )


def compute_market_shares(fhvhv_fact: DataFrame) -> DataFrame:
    """Compute trip share, fares, driver pay and the pay-to-fare ratio per month and operator.

    Fares and pay are summed only over trips where both are finite, to avoid biasing the ratio.
    """
    has_fare_and_pay = is_finite("base_passenger_fare") & is_finite("driver_pay")
    totals = group_by_month_and_license(fhvhv_fact).agg(
        F.count("*").alias("trips"),
        round_to_cents(
            F.sum(F.when(has_fare_and_pay, F.col("base_passenger_fare")))
        ).alias("fare"),
        round_to_cents(F.sum(F.when(has_fare_and_pay, F.col("driver_pay")))).alias(
            "driver_pay"
        ),
    )
    return totals.selectExpr(
        "pickup_month",
        "hvfhs_license_key",
        "trips",
        "trips / sum(trips) OVER (PARTITION BY pickup_month) AS trip_share",
        "fare",
        "driver_pay",
        "CASE WHEN fare > 0 THEN driver_pay / fare END AS pay_ratio",
    )


def green_revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report green trips and revenue by vendor, trip type, rate and payment, with all subtotals."""
    return build_revenue_cube(Inputs(spark, data_dir).fact(GREEN))


def license_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each for-hire operator's monthly trip share, fares and driver pay."""
    return compute_market_shares(
        Inputs(spark, data_dir).fact(FHVHV.requiring("pickup_date"))
    )
