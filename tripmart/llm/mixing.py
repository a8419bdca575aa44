"""Weighted interleaving of sources using proportionate-fair (Pfair) scheduling.

The mix is a sequence of slots, each holding one block of documents. Block ``j`` (zero-based) of a
source with weight ``w`` is released at slot ``floor(j / w)`` and is due before slot
``ceil((j + 1) / w)``. Each slot is assigned to the released block with the earliest deadline. After
any ``t`` slots, each source's block count therefore differs from ``w * t`` by less than one.

Weights are integer shares and are never rounded. Slots are partitioned across tasks (see
``pfair``). Each source is scheduled by its own weight, regardless of the number of sources. Sources
of equal weight have the same releases and deadlines, so they are scheduled round-robin as one
cohort. Everything runs in Spark SQL.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tripmart.llm.pfair import get_product_type, build_schedule
from tripmart.llm.tables import deduplicate_by_key, materialise, materialise_for_join
from tripmart.operators.broadcast import broadcast_if_small
from tripmart.operators.numbering import add_row_numbers

# Key of the fallback weight shared by the null source and all sources without their own weight.
OTHER_SOURCES = None

# A mapping of source to weight or, for many sources, a DataFrame of ``source`` and ``weight``.
Weights = Mapping[str | None, int] | DataFrame


def mix_sources(
    docs: DataFrame, weights: Weights, block_size: int = 1, seed: int = 0
) -> DataFrame:
    """Assign document positions that interleave each ``source`` in proportion to ``weights``.

    Each source's documents are shuffled by ``seed`` and split into blocks of ``block_size``. The
    mix ends at the first slot that its source cannot fill, so no document is repeated, and surplus
    documents from overrepresented sources are not ``selected``.

    Returns one row per document: ``doc_id``, ``source``, the source's ``weight`` as a fraction, the
    ``block`` with its ``release`` and ``deadline``, and ``selected``. Selected rows also have the
    block's ``slot`` and the document's ``position`` in the mix, both consecutive from 0.

    The null source and sources without a weight share the ``OTHER_SOURCES`` weight. If that is not
    set, they have weight 0 and are not selected. If a source cannot fill one block, its weight is
    redistributed to the rest. Empty input returns no rows, and the text column is not read. Shuffle
    ties are broken by id. Null and duplicate ids are handled by ``deduplicate_by_key``.
    """
    if block_size < 1:
        raise ValueError("Blocks must not be empty.")
    shares = _weights_to_shares(docs.sparkSession, weights)
    # A null stream corresponds to OTHER_SOURCES.
    rows = (
        _get_document_sources(docs)
        .join(broadcast_if_small(shares), F.col("source") == F.col("stream"), "left")
        .select(
            "doc_id", "source", "stream", F.xxhash64(F.lit(seed), "doc_id").alias("lot")
        )
    )
    # Range-partitioned numbering spreads even a heavily skewed source across all tasks.
    rows = materialise(add_row_numbers(rows, ["stream", "lot", "doc_id"], "number"))
    streams = _build_streams(rows, shares, block_size)
    active_streams = streams.filter("share > 0")
    total_shares, block_count = active_streams.agg(
        F.sum("share"), F.sum("blocks")
    ).first()
    # Schedule one more slot than there are blocks, so at least one slot is always unfilled.
    total_shares = total_shares or 1
    slot_count = (block_count or 0) + 1

    def get_cohort_turn(block_col: str) -> Column:
        return F.col(block_col) * F.col("members") + F.col("member")

    # The index of a stream's first missing block equals its block count.
    cohorts = materialise(
        active_streams.groupBy("cohort", "share", "members").agg(
            F.min(get_cohort_turn("blocks")).alias("turn")
        )
    )
    schedule = materialise(build_schedule(cohorts, total_shares, slot_count))
    unfilled_slots = schedule.join(broadcast_if_small(cohorts), ["cohort", "turn"])
    end_slot = unfilled_slots.agg(F.min("slot")).first()[0] or 0

    rank = F.col("number") - F.col("first")
    share = F.nullif(F.col("share"), F.lit(0))
    block, slot = F.col("block"), F.col("slot")
    total_lit = F.lit(total_shares).cast(get_product_type(total_shares, slot_count))
    selected = F.coalesce(slot < end_slot, F.lit(False))
    return (
        rows.join(
            broadcast_if_small(streams), F.col("stream").eqNullSafe(F.col("name"))
        )
        .withColumn("block", _integer_divide(rank, F.lit(block_size)))
        .withColumn("turn", get_cohort_turn("block"))
        .join(schedule, ["cohort", "turn"], "left")
        .select(
            "doc_id",
            "source",
            (F.col("share") / total_shares).alias("weight"),
            "block",
            _integer_divide(block * total_lit, share).alias("release"),
            _integer_divide((block + 1) * total_lit + share - 1, share).alias(
                "deadline"
            ),
            selected.alias("selected"),
            F.when(selected, slot).alias("slot"),
            F.when(selected, slot * block_size + rank % block_size).alias("position"),
        )
    )


def mix_documents(
    docs: DataFrame, weights: Weights, block_size: int = 1, seed: int = 0
) -> DataFrame:
    """Return the documents selected by :func:`mix_sources` in mix order, with all columns."""
    docs = deduplicate_by_key(docs, least="source")
    mix = mix_sources(docs, weights, block_size, seed)
    positions = materialise_for_join(
        mix.filter("selected").select("doc_id", "position")
    )
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    return rows.join(positions, "doc_id").orderBy("position").select("row.*")


def compute_tempered_weights(
    docs: DataFrame, exponent: float = 0.5, block_size: int = 1
) -> DataFrame:
    """Compute a ``weight`` per ``source`` that downsamples large sources and never oversamples.

    Up to the mean size, a source's weight equals its size. Above that, it grows only as the size
    raised to ``exponent``. The null source counts as one source. Sizes are full blocks of the rows
    that :func:`mix_sources` schedules, because an exhausted source would end the mix early.
    """
    block_count = _integer_divide(F.count("*"), F.lit(block_size)).alias("count")
    source_sizes = materialise(
        _get_document_sources(docs)
        .groupBy("source")
        .agg(block_count)
        .filter("count > 0")
    )
    mean_size = F.lit(source_sizes.agg(F.avg("count")).first()[0])
    weight = F.least(
        "count", F.ceil(mean_size * F.pow(F.col("count") / mean_size, exponent))
    )
    return source_sizes.select("source", weight.alias("weight"))


def _get_document_sources(docs: DataFrame) -> DataFrame:
    doc_sources = docs.select(
        F.col("doc_id").cast("long"), F.col("source").cast("string")
    )
    return deduplicate_by_key(doc_sources, least="source")


def _weights_to_shares(spark: SparkSession, weights: Weights) -> DataFrame:
    """Validate the weights and return them as a DataFrame of ``stream`` and ``share``."""
    error_message = "Weights must be whole numbers from 0, one for each source."
    if not isinstance(weights, DataFrame):
        if not all(isinstance(weight, int) for weight in weights.values()):
            raise ValueError(error_message)
        divisor = math.gcd(*weights.values()) or 1
        names = F.lit(list(weights)).cast("array<string>")
        values = F.lit([weight // divisor for weight in weights.values()]).cast(
            "array<long>"
        )
        pairs = F.inline(F.arrays_zip(names, values)).alias("source", "weight")
        weights = spark.range(1, numPartitions=1).select(pairs)
    if not isinstance(weights.schema["weight"].dataType, IntegralType):
        raise ValueError(error_message)
    shares = materialise(
        weights.selectExpr("string(source) AS stream", "bigint(weight) AS share")
    )
    stream_stats = shares.groupBy("stream").agg(
        F.count("*").alias("times"), F.min("share").alias("low")
    )
    if not stream_stats.filter("times > 1 OR low < 0 OR low IS NULL").isEmpty():
        raise ValueError(error_message)
    return shares


def _build_streams(rows: DataFrame, shares: DataFrame, block_size: int) -> DataFrame:
    """Return each stream's ``name``, ``first`` row number, count of full ``blocks`` and ``share``.

    Streams with equal shares form a ``cohort`` of size ``members``. ``member`` is the stream's
    index within its cohort, ordered by name.
    """
    stream_sizes = rows.groupBy(F.col("stream").alias("name")).agg(
        F.min("number").alias("first"),
        _integer_divide(F.count("*"), F.lit(block_size)).alias("blocks"),
    )
    streams = stream_sizes.join(
        broadcast_if_small(shares), F.col("name").eqNullSafe(F.col("stream")), "left"
    ).selectExpr(
        "name", "first", "blocks", "IF(blocks > 0, coalesce(share, 0), 0) AS share"
    )
    streams = add_row_numbers(streams, ["share", "name"], "place")
    # Break deadline ties between cohorts by their maximum stream name, ascending.
    cohorts = streams.groupBy("share").agg(
        F.max("name").alias("last"),
        F.min("place").alias("leader"),
        F.count("*").alias("members"),
    )
    cohorts = add_row_numbers(materialise(cohorts), ["last"], "cohort")
    member_index = (F.col("place") - F.col("leader")).alias("member")
    return materialise(
        streams.join(cohorts, "share").select(
            "name", "first", "blocks", "share", "cohort", "members", member_index
        )
    )


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)
