"""Source-to-target reconciliation between raw trips and the written fact tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.numbers import money_sum
from tripmart.functions.times import month_of
from tripmart.operators.lookups import count_matches, fact_row_count
from tripmart.plans.datasets import DATASETS, Dataset
from tripmart.schemas import union_all
from tripmart.scratch import materialize, create_scratch_folder
from tripmart.session import map_concurrently
from tripmart.sinks.folders import overwrite_folder
from tripmart.sources.dimensions import Dimensions
from tripmart.sources.inputs import Inputs


class ReconciliationError(RuntimeError):
    """A fact table has a row count mismatch that dropped trips and join fan-out do not explain."""


def reconcile(
    trips: DataFrame, written_fact: DataFrame, dataset: Dataset, dimensions: Dimensions
) -> DataFrame:
    """Compare row counts and fare totals between raw trips and the fact table per pickup month.

    Raises :class:`ReconciliationError` unless, for every month, the fact row count equals raw rows
    minus dropped rows plus the extra rows caused by duplicate dimension keys.
    """
    month = month_of(dataset.pickup_time).alias("pickup_month")
    rows_per_trip = fact_row_count(dataset.lookups)
    fare = F.col(dataset.fare)
    source_df = count_matches(trips, dataset.lookups, dimensions).select(
        month,
        rows_per_trip.alias("copies"),
        fare.alias("raw_fare"),
        F.when(rows_per_trip == 0, fare).alias("dropped_fare"),
    )
    target_df = written_fact.select(month, fare.alias("fact_fare"))
    monthly_totals = materialize(
        source_df.unionByName(target_df, allowMissingColumns=True)
        .groupBy(F.lit(dataset.name).alias("dataset"), "pickup_month")
        .agg(
            F.expr("count(copies) AS raw_rows"),
            F.expr("count_if(copies = 0) AS dropped_rows"),
            F.expr("sum(IF(copies > 1, copies - 1, 0)) AS extra_rows"),
            F.expr("count_if(copies IS NULL) AS fact_rows"),
            *(
                money_sum(name).alias(name)
                for name in ("raw_fare", "dropped_fare", "fact_fare")
            ),
        )
    )

    mismatch = monthly_totals.filter(
        "fact_rows != raw_rows - dropped_rows + extra_rows"
    ).first()
    if mismatch:
        raise ReconciliationError(
            f"Row counts do not balance, for example in {mismatch}."
        )
    return monthly_totals


def load_reconciliation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write both fact tables and reconcile their row counts and fares against the raw trips."""
    inputs = Inputs(spark, data_dir)
    out_dir = out_dir or create_scratch_folder(spark)

    def write_and_reconcile(dataset: Dataset) -> DataFrame:
        written_fact = overwrite_folder(
            inputs.fact(dataset), f"{out_dir}/{dataset.output_folder}"
        )
        return reconcile(
            inputs.trips(dataset), written_fact, dataset, inputs.dimensions
        )

    return union_all(map_concurrently(spark, write_and_reconcile, DATASETS))
