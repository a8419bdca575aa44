"""Helpers for building a Spark session and running independent actions concurrently."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 8

# Static settings, which can only be set at session startup.
_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Iterative jobs checkpoint every iteration, and Spark never deletes checkpoints by default.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every expression makes planning several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Recommended defaults. Job results do not depend on them.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Sketches are grouped by location or base; the default sort-based fallback is at 128 groups.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # Each task writes to few output partitions, so concurrent writers are cheaper than a sort.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
}


def build_session(
    app_name: str = "tripmart", extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``extra_conf`` and cluster settings override the recommended ones."""
    settings = {**_STARTUP_SETTINGS, **(extra_conf or {})}
    spark = SparkSession.builder.appName(app_name).config(map=settings).getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for key, value in RECOMMENDED_SETTINGS.items():
        if key not in settings and not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``action`` to each item in a thread pool and return the results in input order.

    All actions finish before the first failure, if any, is raised. The Spark jobs inherit
    the caller's job group and scheduler pool.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run zero-argument callables concurrently. See :func:`map_concurrently`."""
    return map_concurrently(spark, lambda action: action(), actions)
