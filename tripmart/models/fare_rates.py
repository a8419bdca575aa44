"""Least-squares estimation of each operator's fare rates from trip data."""

from itertools import combinations_with_replacement

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.models.features import HAS_VALID_LENGTH
from tripmart.plans.datasets import FHVHV
from tripmart.sources.code_lists import HAS_KNOWN_LICENSE
from tripmart.sources.inputs import Inputs

MAX_FARE = 2000

# Relative tolerance for rounding error in floating-point sums.
_EPSILON = 1e-13


def fit_fare_rates(trips: DataFrame) -> DataFrame:
    """Fit fare = base_charge + per_mile * miles + per_minute * minutes for each license.

    The coefficients and RMSE follow from means and covariances, so one aggregation is enough. Rates
    are null if miles or minutes have zero variance, or if the two are collinear.
    """
    valid_trips = trips.filter(
        f"{HAS_KNOWN_LICENSE} AND {HAS_VALID_LENGTH}"
        f" AND base_passenger_fare > 0 AND base_passenger_fare <= {MAX_FARE}"
    ).selectExpr(
        "hvfhs_license_num",
        "trip_miles AS miles",
        "trip_time / 60 AS minutes",
        "base_passenger_fare AS fare",
    )
    cols = ("miles", "minutes", "fare")
    moments = valid_trips.groupBy("hvfhs_license_num").agg(
        F.count("*").alias("trips"),
        *(F.avg(name).alias(name) for name in cols),
        *(
            F.covar_pop(a, b).alias(f"{a}_{b}")
            for a, b in combinations_with_replacement(cols, 2)
        ),
    )

    determinant = "(miles_miles * minutes_minutes - miles_minutes * miles_minutes)"
    is_full_rank = f"""sqrt(miles_miles) > {_EPSILON} * miles
        AND sqrt(minutes_minutes) > {_EPSILON} * minutes
        AND {determinant} > {_EPSILON} * miles_miles * minutes_minutes
        AND trips >= 3"""
    rates = moments.selectExpr(
        "*", f"IF({is_full_rank}, {determinant}, NULL) AS divisor"
    ).selectExpr(
        "*",
        "(miles_fare * minutes_minutes - minutes_fare * miles_minutes) / divisor AS per_mile",
        "(minutes_fare * miles_miles - miles_fare * miles_minutes) / divisor AS per_minute",
    )
    residual_var = "(fare_fare - per_mile * miles_fare - per_minute * minutes_fare)"
    return rates.selectExpr(
        "hvfhs_license_num",
        "trips",
        "fare - per_mile * miles - per_minute * minutes AS base_charge",
        "per_mile",
        "per_minute",
        f"sqrt(IF({residual_var} < {_EPSILON} * fare_fare, 0, {residual_var})) AS rmse",
    )


def fare_rate_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each operator's effective base charge, per-mile rate and per-minute rate."""
    return fit_fare_rates(Inputs(spark, data_dir).trips(FHVHV))
