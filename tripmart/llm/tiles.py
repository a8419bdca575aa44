"""Tiled pairwise comparison within buckets of any size.

Each bucket is split into blocks of bounded weight, and each pair of blocks forms a tile. Every
pair of members is compared in exactly one tile, and a large bucket's tiles are distributed across
the cluster. Pairs are generated inside tasks and never materialized as rows.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.arrays import (
    split_by_size,
    concat_ranges,
    offsets_to_row_indices,
    row_sums,
    run_offsets,
)
from tripmart.llm.tables import materialise_for_join

_ROWS_PER_CALL = 2**12
_PAIRS_PER_STEP = 2**17
_MATRIX_CELLS = 2**22


def find_candidate_buckets(members: DataFrame, block_weight: int) -> DataFrame:
    """Return each ``bucket`` with multiple members, with its ``count`` and number of ``blocks``."""
    bucket_sizes = members.groupBy("bucket").agg(
        F.count("*").alias("count"),
        F.ceil(F.sum("weight") / block_weight).alias("blocks"),
    )
    return materialise_for_join(bucket_sizes.filter("count > 1"))


def assign_tiles(members: DataFrame, buckets: DataFrame) -> DataFrame:
    """Assign the members of the buckets from :func:`find_candidate_buckets` to tiles.

    Returns ``bucket``, ``tile``, ``side`` and ``id``. In a two-block tile, side -1 is compared
    with side 1. In a single-block tile, every member has side 0.
    """
    return (
        members.join(buckets, "bucket")
        .withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .selectExpr(
            "bucket",
            "least(block, other) * blocks + greatest(block, other) AS tile",
            "tinyint(sign(block - other)) AS side",
            "id",
        )
    )


def assign_bipartite_tiles(members: DataFrame, block_weight: int) -> DataFrame:
    """Assign tiles that compare a bucket's ``side`` -1 with its side 1, with no same-side pairs.

    Tile ids are negative to avoid colliding with those from :func:`assign_tiles` in one bucket.
    """
    side = F.col("side")
    block = F.col("block")
    other_block = F.col("other")
    is_left = side < 0
    num_left_blocks, num_right_blocks = (
        F.greatest(
            F.ceil(F.sum(F.when(side_filter, F.col("weight"))) / block_weight), F.lit(1)
        )
        for side_filter in (is_left, ~is_left)
    )
    bucket_sizes = members.groupBy("bucket").agg(
        num_left_blocks.alias("lefts"),
        num_right_blocks.alias("rights"),
        (F.min(side) < F.max(side)).alias("met"),
    )
    num_own_blocks = F.when(is_left, F.col("lefts")).otherwise(F.col("rights"))
    num_other_blocks = F.col("lefts") + F.col("rights") - num_own_blocks
    left = F.when(is_left, block).otherwise(other_block)
    right = F.when(is_left, other_block).otherwise(block)
    tile = -1 - (left * F.col("rights") + right)
    return (
        members.join(
            materialise_for_join(bucket_sizes.filter("met").drop("met")), "bucket"
        )
        .withColumn("block", F.pmod(F.xxhash64("id"), num_own_blocks))
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_other_blocks - 1)))
        .select("bucket", tile.alias("tile"), side.cast("tinyint"), "id")
    )


def map_tiles(
    df: DataFrame,
    compare: Callable[[pa.RecordBatch, np.ndarray], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Call ``compare`` with batches of complete tiles, each sorted by side, and their offsets."""

    def compare_in_chunks(
        batch: pa.RecordBatch, offsets: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        for chunk in split_by_size(np.diff(offsets), _ROWS_PER_CALL):
            bounds = offsets[chunk.start : chunk.stop + 1]
            yield from compare(batch[bounds[0] : bounds[-1]], bounds - bounds[0])

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        last_tile = None
        for batch in batches:
            batch = (
                batch if last_tile is None else pa.concat_batches([last_tile, batch])
            )
            offsets = run_offsets(batch["bucket"].to_numpy(), batch["tile"].to_numpy())
            yield from compare_in_chunks(batch, offsets[:-1])
            last_tile = batch[offsets[-2] :]
        if last_tile is not None:
            yield from compare(last_tile, np.array([0, len(last_tile)]))

    partitioned_df = df.repartition("bucket", "tile").sortWithinPartitions(
        "bucket", "tile", "side"
    )
    return partitioned_df.mapInArrow(process_partition, schema)


def iter_tile_pairs(
    sides: np.ndarray, offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row index pairs to compare in each tile, in bounded chunks ordered by left row."""
    sizes = np.diff(offsets)
    rows = np.arange(len(sides))
    ends = np.repeat(offsets[1:], sizes)
    right_sizes = np.repeat(row_sums((sides > 0).astype(np.int64), offsets), sizes)
    counts = np.select([sides < 0, sides == 0], [right_sizes, ends - rows - 1])
    for chunk in split_by_size(counts, _PAIRS_PER_STEP):
        yield np.repeat(rows[chunk], counts[chunk]), concat_ranges(
            ends[chunk] - counts[chunk], counts[chunk]
        )


def compute_intersection_sizes(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a square matrix of pairwise set intersection sizes, valid only off the diagonal."""
    num_sets = len(offsets) - 1
    codes = pa.array(values).dictionary_encode().indices.to_numpy()
    is_shared = np.bincount(codes) > 1
    shared_mask = is_shared[codes]
    rows = offsets_to_row_indices(offsets)[shared_mask]
    columns = (is_shared.cumsum() - 1)[codes[shared_mask]]
    counts = np.zeros((num_sets, num_sets))
    num_columns = int(is_shared.sum())
    chunk_size = _MATRIX_CELLS // num_sets + 1
    for start in range(0, num_columns, chunk_size):
        in_chunk = (columns >= start) & (columns < start + chunk_size)
        membership = np.zeros(
            (num_sets, min(chunk_size, num_columns - start)), np.float32
        )
        membership[rows[in_chunk], columns[in_chunk] - start] = 1
        counts += membership @ membership.T
    return counts
