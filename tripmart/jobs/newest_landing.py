"""Land raw deliveries by ingest date and read the latest partition."""

from pyspark.sql import DataFrame, SparkSession

from tripmart.plans.datasets import DATASETS, ROUTE_COLUMNS, Dataset
from tripmart.plans.facts import union_datasets
from tripmart.scratch import create_scratch_folder
from tripmart.session import map_concurrently
from tripmart.sources.inputs import Inputs
from tripmart.sources.landing import LandingZone


def read_latest_trips(landing: LandingZone) -> DataFrame:
    """Read the core trip columns from each dataset's latest landing partition."""

    def select_core_columns(trips: DataFrame, dataset: Dataset) -> DataFrame:
        return trips.selectExpr(
            "ingest_date",
            "source_month",
            f"{dataset.pickup_time} AS pickup_datetime",
            *ROUTE_COLUMNS,
            f"{dataset.fare} AS fare",
        )

    latest_trips = {dataset: landing.read_newest(dataset) for dataset in DATASETS}
    return union_datasets(latest_trips, select_core_columns)


def landing_day_read(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Land all deliveries by ingest date and read back only each dataset's latest partition."""
    trips = Inputs(spark, data_dir).all_trips()
    landing = LandingZone(
        spark, f"{out_dir or create_scratch_folder(spark)}/deliveries"
    )
    map_concurrently(
        spark, lambda dataset: landing.land_deliveries(trips[dataset], dataset), trips
    )
    return read_latest_trips(landing)
