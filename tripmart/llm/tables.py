"""Input preparation and materialization of intermediate results for corpus operators.

Operators select their required columns before adding new ones, so extra input columns cannot
cause name collisions. Null text is treated as an empty string.

Operators whose output references documents by id all apply :func:`deduplicate_by_key`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators.broadcast import broadcast_if_few_rows
from tripmart.scratch import materialize

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
# Slightly smaller than the largest text slice that a task processes at once.
_BATCH_BYTES = 7 * 2**19


def materialise(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared scratch storage and let Spark clean up its upstream shuffle files."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def materialise_for_join(df: DataFrame) -> DataFrame:
    """Materialize a numeric DataFrame and add a broadcast hint if it has few enough rows.

    Otherwise the join shuffles both sides, which lets Spark split skewed partitions.
    """
    materialized_df = materialise(df)
    return broadcast_if_few_rows(materialized_df, materialized_df.count())


def clean_text() -> Column:
    """Return the ``text`` column, replacing nulls with "" and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias(
        "text"
    )


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", least: str = "text"
) -> DataFrame:
    """Return one row per ``key``, keeping the row with the smallest value in column ``least``.

    Rows with a null key are dropped because results could not reference them. Only rows with
    duplicate keys are shuffled.
    """
    valid_df = df.filter(F.col(key).isNotNull())
    duplicate_keys = valid_df.groupBy(key).count().filter("count > 1").select(key)
    if duplicate_keys.isEmpty():
        return valid_df
    duplicate_keys = materialise_for_join(duplicate_keys)
    packed_df = valid_df.select(
        key, F.col(least).alias("least"), F.struct("*").alias("row")
    )
    deduped_df = (
        packed_df.join(duplicate_keys, key, "left_semi")
        .groupBy(key)
        .agg(F.min_by("row", F.struct("least", F.to_json("row"))).alias("row"))
    )
    return (
        packed_df.join(duplicate_keys, key, "left_anti")
        .select("row.*")
        .union(deduped_df.select("row.*"))
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python, unless the session already configures it.

    Default-sized batches are copied several times off-heap and in the Python workers, using
    hundreds of megabytes that the executor memory settings do not account for.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, _BATCH_BYTES)


def prepare_texts(docs: DataFrame) -> DataFrame:
    """Return one row per document with non-null ``doc_id`` and ``text``, ready for Python tasks."""
    limit_arrow_batch_size(docs.sparkSession)
    return deduplicate_by_key(docs.select(F.col("doc_id").cast("long"), "text")).select(
        "doc_id", clean_text()
    )


def measure(texts: DataFrame) -> tuple[int, int]:
    """Return the row count and total text bytes, which operators use to partition their work."""
    row_count, total_bytes = texts.agg(
        F.count("*"), F.sum(F.octet_length("text"))
    ).first()
    return row_count, total_bytes or 0


def filter_kept_documents(docs: DataFrame, filter_results: DataFrame) -> DataFrame:
    """Drop the documents whose ``kept`` flag is false in ``filter_results``."""
    dropped_ids = materialise_for_join(
        filter_results.filter(~F.col("kept")).select("doc_id")
    )
    return docs.join(dropped_ids, docs["doc_id"] == dropped_ids["doc_id"], "left_anti")
