"""For-hire trip duration model, using features available at pickup."""

import math
from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.times import SECONDS_PER_DAY
from tripmart.models.features import (
    HAS_VALID_LENGTH,
    HOLDOUT_START,
    PICKUP_LOCATION,
    CategoricalFeature,
    Features,
    LinearModel,
    split_by_pickup_date,
)
from tripmart.plans.datasets import FHVHV, ROUTE_COLUMNS
from tripmart.sources.inputs import Inputs

_FEATURES = Features(
    numbers={"log_miles": "ln(trip_miles + 0.5)"},
    categories={
        "hour_kind": CategoricalFeature(
            "hour(pickup_datetime) + IF(weekday(to_date(pickup_datetime)) >= 5, 24, 0)",
            48,
        ),
        "pickup_location": PICKUP_LOCATION,
    },
)
_PRIOR_SECONDS = 900


def fit_trip_time(trips: DataFrame) -> LinearModel:
    """Fit duration as a power law of distance, with multiplicative hour and location effects.

    The model is linear in log space, which also limits the influence of outlier durations.
    """
    cells = _FEATURES.cells(
        trips.filter(HAS_VALID_LENGTH), "ln(trip_time)", math.log(_PRIOR_SECONDS)
    )
    return _FEATURES.fit(cells, LinearRegression(weightCol="weight", regParam=0.002))


def predict_trip_time(model: LinearModel, trips: DataFrame) -> DataFrame:
    """Add ``predicted_seconds``, clamped to [1 second, 1 day]. Requires pickup time and miles."""
    seconds = F.least(
        F.greatest(F.exp(model.score()), F.lit(1)), F.lit(SECONDS_PER_DAY)
    )
    return trips.withColumn("predicted_seconds", seconds)


def trip_time_model(
    spark: SparkSession, data_dir: str, score_from: date = HOLDOUT_START
) -> DataFrame:
    """Train on trips before ``score_from`` and predict durations for the holdout trips."""
    trips = Inputs(spark, data_dir).trips(FHVHV).filter(HAS_VALID_LENGTH)
    projected = trips.select(
        "hvfhs_license_num",
        "pickup_datetime",
        *ROUTE_COLUMNS,
        "trip_miles",
        "trip_time"
    )
    train, holdout = split_by_pickup_date(projected, score_from)
    return predict_trip_time(fit_trip_time(train), holdout)
