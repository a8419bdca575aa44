"""Shared utilities for trip models: training data selection, features and linear model fitting.

MLlib makes many passes over its input, so trips are first reduced, in a single aggregation, to
cells with similar feature values. Models are trained on the cells, weighted by trip count. The
number of cells depends on feature cardinality, not on the number of trips.
"""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from datetime import date
from itertools import islice

from pyspark.ml import Estimator, Pipeline
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.times import SECONDS_PER_DAY
from tripmart.scratch import truncate_lineage

# Models are trained on pickups before this date and evaluated on the rest.
HOLDOUT_START = date(2023, 4, 1)
MAX_MILES = 200
HAS_VALID_LENGTH = f"trip_miles > 0 AND trip_miles <= {MAX_MILES} AND trip_time BETWEEN 1 AND {SECONDS_PER_DAY}"

_PRIOR_WEIGHT = 0.01


def split_by_pickup_date(trips: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    """Split trips into pickups before ``cutoff`` and on or after it, dropping null pickup times."""
    is_before_cutoff = F.expr(f"pickup_datetime < TIMESTAMP_NTZ '{cutoff} 00:00:00'")
    return trips.filter(is_before_cutoff), trips.filter(~is_before_cutoff)


@dataclass(frozen=True)
class CategoricalFeature:
    """A categorical feature defined by a SQL expression that returns an index in ``[0, size)``."""

    sql: str
    size: int


@dataclass(frozen=True)
class IndexedFeature:
    """A categorical feature whose integer values, such as location IDs, are indexed in training.

    Each value gets its own index; null and unseen values map to 0. MLlib solves for at most 4,096
    coefficients, so all but the ``max_values`` most frequent values are treated as unseen.
    """

    sql: str
    max_values: int = 4000

    def slots(
        self, cells: DataFrame, column: str
    ) -> tuple[CategoricalFeature, CategoricalFeature]:
        """Index ``column`` by frequency and return the encoded features for cells and raw trips."""
        weights = (
            cells.dropna(subset=column)
            .groupBy(column)
            .agg(F.sum("weight").alias("weight"))
        )
        top_values = weights.orderBy(F.desc("weight"), column).take(self.max_values)
        literals = ", ".join(f"{value}L" for value, _ in top_values)
        cell_feature, trip_feature = (
            CategoricalFeature(
                f"int(nvl(array_position(array({literals}), {sql}), 0))",
                len(top_values) + 1,
            )
            for sql in (column, self.sql)
        )
        return cell_feature, trip_feature


PICKUP_LOCATION = IndexedFeature("pulocationid")


@dataclass(frozen=True)
class Features:
    """Model features as SQL over raw trip columns. Only an ``IndexedFeature`` may be null.

    A cell groups trips with the same categorical values and numeric bins of width ``cell_width``.
    """

    numbers: Mapping[str, str]
    categories: Mapping[str, CategoricalFeature | IndexedFeature]
    cell_width: float = 0.5

    def cells(self, trips: DataFrame, label: str, prior: float) -> DataFrame:
        """Aggregate trips into cells of categories, numeric means, mean ``label`` and ``weight``.

        The weight is the trip count. A fallback cell with label ``prior`` and negligible weight is
        appended so that a model can still be fitted when there are no training trips.
        """
        exprs = {
            **self.numbers,
            **{name: feature.sql for name, feature in self.categories.items()},
        }
        bins = (F.floor(F.col(name) / self.cell_width) for name in self.numbers)
        means = (F.avg(name).alias(name) for name in (*self.numbers, "label"))
        features = (f"{sql} AS {name}" for name, sql in exprs.items())
        cells = (
            trips.selectExpr(*features, f"{label} AS label")
            .groupBy(*self.categories, *bins)
            .agg(*means, F.count("*").alias("weight"))
            .select(*exprs, "label", "weight")
        )
        fallback = map(F.lit, [*(0 for _ in exprs), prior, _PRIOR_WEIGHT])
        return cells.union(
            trips.sparkSession.range(1, numPartitions=1).select(*fallback)
        )

    def fit(self, cells: DataFrame, estimator: Estimator) -> "LinearModel":
        """Fit an MLlib linear estimator on the aggregated cells."""
        cells = truncate_lineage(cells)
        trip_categories = dict(self.categories)
        for name, feature in self.categories.items():
            if isinstance(feature, IndexedFeature):
                feature, trip_categories[name] = feature.slots(cells, name)
                cells = cells.withColumn(name, F.expr(feature.sql))
            # Declaring the cardinality saves the encoder a pass and allows values unseen in training.
            metadata = {"ml_attr": {"type": "nominal", "num_vals": feature.size}}
            cells = cells.withMetadata(name, metadata)
        encoded_cols = [f"{name}_slots" for name in self.categories]
        stages = [
            OneHotEncoder(
                inputCols=list(self.categories), outputCols=encoded_cols, dropLast=False
            ),
            VectorAssembler(
                inputCols=[*self.numbers, *encoded_cols], outputCol="features"
            ),
            estimator,
        ]
        model = Pipeline(stages=stages).fit(cells).stages[-1]
        coefficients = tuple(model.coefficients.toArray().tolist())
        return LinearModel(
            replace(self, categories=trip_categories), model.intercept, coefficients
        )


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear model, with numeric coefficients first and then one per categorical value."""

    features: Features
    intercept: float
    coefficients: tuple[float, ...]

    def score(self) -> Column:
        """Return the linear predictor over raw trip columns, without building a feature vector."""
        weights = (f"{weight!r}D" for weight in self.coefficients)
        terms = [f"{next(weights)} * ({sql})" for sql in self.features.numbers.values()]
        for feature in self.features.categories.values():
            terms.append(
                f"array({', '.join(islice(weights, feature.size))})[{feature.sql}]"
            )
        return F.expr(" + ".join(terms)) + self.intercept
