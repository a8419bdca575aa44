"""Test data builders for valid trips and dimensions, with per-test overrides."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tripmart.plans.datasets import Dataset
from tripmart.schemas import create_literal_df
from tripmart.sources.dimensions import CALENDAR_COLUMNS, ZONE_COLUMNS, Dimensions

DAY = date(2023, 3, 12)
_DEFAULTS_BY_COLUMN = {
    "hvfhs_license_num": "HV0003",
    "source_month": date(2023, 3, 1),
    "ingest_date": date(2023, 5, 1),
}
_DEFAULTS_BY_TYPE = {
    "timestamp_ntz": datetime(2023, 3, 12, 2, 30),
    "string": "N",
    "double": 1.0,
}


def trips(spark: SparkSession, dataset: Dataset, *overrides: dict) -> DataFrame:
    """Build one raw trip per dict in ``overrides``. The default values pass every lookup."""
    columns = dataset.raw_columns
    defaults = {
        name: _DEFAULTS_BY_COLUMN.get(name, _DEFAULTS_BY_TYPE.get(dtype, 1))
        for name, dtype in columns.items()
    }
    rows = [tuple({**defaults, **override}.values()) for override in overrides]
    return create_literal_df(spark, rows, columns)


def dimensions(
    spark: SparkSession, locations: tuple = (1, 2), days: tuple = (DAY,)
) -> Dimensions:
    """Build dimensions with surrogate keys in input order, from 101 for zones and 501 for dates."""
    zones = [
        (key, location, "North", f"Zone {key}", None)
        for key, location in enumerate(locations, 101)
    ]
    calendar = [(key, day, None, False) for key, day in enumerate(days, 501)]
    return Dimensions(
        create_literal_df(spark, zones, ZONE_COLUMNS),
        create_literal_df(spark, calendar, CALENDAR_COLUMNS),
    )


def column(df: DataFrame, name: str) -> list:
    """Collect the values of one column, sorted with nulls first."""
    return [value for (value,) in df.select(name).orderBy(name).collect()]
