"""Tip probability model for for-hire trips."""

from datetime import date

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.numbers import is_finite, is_positive
from tripmart.models.features import (
    HOLDOUT_START,
    PICKUP_LOCATION,
    CategoricalFeature,
    Features,
    LinearModel,
    split_by_pickup_date,
)
from tripmart.plans.datasets import FHVHV, ROUTE_COLUMNS
from tripmart.sources.code_lists import CODE_LISTS
from tripmart.sources.inputs import Inputs

_LICENSES = CODE_LISTS["license"]
_FEATURES = Features(
    numbers={"log_fare": "ln(least(greatest(base_passenger_fare, 1), 1000))"},
    categories={
        "operator": CategoricalFeature(
            f"coalesce({_LICENSES.key_of('hvfhs_license_num')}, 0)",
            len(_LICENSES.labels) + 1,
        ),
        "is_shared": CategoricalFeature(
            "IF(shared_request_flag IN ('Y', 'y'), 1, 0)", 2
        ),
        "pickup_location": PICKUP_LOCATION,
    },
)


def filter_valid_tips(trips: DataFrame) -> DataFrame:
    """Return trips with a positive fare and a finite, non-negative tip."""
    return trips.filter(
        is_positive(FHVHV.fare) & is_finite("tips") & (F.col("tips") >= 0)
    )


def fit_tipping(trips: DataFrame) -> LinearModel:
    """Fit a logistic regression of tipping on fare, operator, ride sharing and pickup location."""
    cells = _FEATURES.cells(
        filter_valid_tips(trips), label="IF(tips > 0, 1, 0)", prior=0.5
    )
    estimator = GeneralizedLinearRegression(
        family="binomial", weightCol="weight", regParam=0.05, tol=1e-3
    )
    return _FEATURES.fit(cells, estimator)


def predict_tipping(model: LinearModel, trips: DataFrame) -> DataFrame:
    """Add ``tip_probability`` to each trip without reading the ``tips`` column."""
    return trips.withColumn("tip_probability", 1 / (1 + F.exp(-model.score())))


def tip_model(
    spark: SparkSession, data_dir: str, score_from: date = HOLDOUT_START
) -> DataFrame:
    """Train on trips before ``score_from`` and predict tip probability for the holdout trips."""
    train, holdout = split_by_pickup_date(
        filter_valid_tips(Inputs(spark, data_dir).trips(FHVHV)), score_from
    )
    return predict_tipping(fit_tipping(train), holdout).selectExpr(
        "hvfhs_license_num",
        "pickup_datetime",
        *ROUTE_COLUMNS,
        "base_passenger_fare",
        "tips > 0 AS tipped",
        "tip_probability",
    )
