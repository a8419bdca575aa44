"""Validation of reported trip durations against pickup and drop-off timestamps."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.times import seconds_between
from tripmart.plans.datasets import FHVHV
from tripmart.sources.code_lists import HAS_KNOWN_LICENSE
from tripmart.sources.inputs import Inputs

CITY_TIME_ZONE = "America/New_York"
TOLERANCE_SECONDS = 60


def _utc_offset(time_expr: str, time_zone: str) -> Column:
    """Return a local time's UTC offset in seconds, using its first occurrence if ambiguous."""
    return seconds_between(
        f"convert_timezone('{time_zone}', 'UTC', {time_expr})", time_expr
    )


def _is_dst_shift(difference: Column, time_zone: str) -> Column:
    """Check whether ``difference`` matches the change in UTC offset between pickup and drop-off.

    A drop-off in the ambiguous hour when DST ends may fall before or after the transition.
    """
    pickup_offset = _utc_offset("pickup_datetime", time_zone)
    first_offset = _utc_offset("dropoff_datetime", time_zone)
    second_offset = F.least(
        first_offset, _utc_offset("dropoff_datetime + INTERVAL 1 HOUR", time_zone)
    )
    residuals = (
        F.abs(difference - (offset - pickup_offset))
        for offset in (first_offset, second_offset)
    )
    return F.least(*residuals) <= TOLERANCE_SECONDS


def compare_durations(trips: DataFrame, time_zone: str = CITY_TIME_ZONE) -> DataFrame:
    """Count each known operator's monthly trips by how ``trip_time`` compares to wall-clock time.

    The verdict is ``agrees``, ``clock_change`` if a DST transition explains the difference,
    ``disagrees``, or ``unknown`` if a value is missing. ``mean_difference`` is in seconds, and is
    positive when the wall-clock duration exceeds the reported one.
    """
    wall_clock_seconds = seconds_between("pickup_datetime", "dropoff_datetime")
    difference = F.col("difference")
    verdict = (
        F.when(difference.isNull(), "unknown")
        .when(F.abs(difference) <= TOLERANCE_SECONDS, "agrees")
        .when(_is_dst_shift(difference, time_zone), "clock_change")
        .otherwise("disagrees")
    )
    return (
        trips.filter(HAS_KNOWN_LICENSE)
        .withColumn("difference", wall_clock_seconds - F.col("trip_time"))
        .groupBy("source_month", "hvfhs_license_num", verdict.alias("verdict"))
        .agg(F.count("*").alias("trips"), F.avg(difference).alias("mean_difference"))
    )


def reported_duration_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check reported for-hire durations against trip timestamps, allowing for daylight saving."""
    return compare_durations(Inputs(spark, data_dir).trips(FHVHV))
