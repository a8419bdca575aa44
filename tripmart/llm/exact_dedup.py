"""Find exact duplicate texts by their recipes: ordered lists of content-defined chunk ids."""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.arrays import (
    from_binary,
    counts_to_offsets,
    slice_text_batches,
    to_binary,
    to_lists,
)
from tripmart.llm.tables import (
    prepare_texts,
    filter_kept_documents,
    deduplicate_by_key,
    materialise,
)
from tripmart.llm.words import mix64
from tripmart.operators.broadcast import BROADCAST_LIMIT

# Equivalent DuckDB query. Expects a ``documents`` table with unique ids.
EXACT_DUPLICATES_SQL = r"""
WITH normalised AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text
    FROM documents
)
SELECT doc_id,
       min(doc_id) OVER equal AS keep_id,
       count(*) OVER equal AS group_size,
       doc_id = min(doc_id) OVER equal AS kept,
       sha256(text) AS text_sha256
FROM normalised
WINDOW equal AS (PARTITION BY text)
"""

MIN_CHUNK_BYTES, MAX_CHUNK_BYTES = 256, 2**14
# A chunk may end where the hash of the last 32 bytes has 11 leading zero bits, about every 2 KiB.
_GEAR_WINDOW, _ZERO_BITS = 32, 11
_GEAR_TABLE = mix64(np.arange(1, 257, dtype=np.uint64)).astype(np.uint32)


def find_exact_duplicates(docs: DataFrame, fingerprint_bits: int = 64) -> DataFrame:
    """Group texts that are identical after collapsing each run of ASCII whitespace to one space.

    Returns one row per document: ``doc_id``, the smallest id in its group (``keep_id``),
    ``group_size``, whether it is ``kept``, and the normalised text's ``text_sha256``.

    Equality never relies on hashes alone. Chunks with the same fingerprint are compared byte by
    byte, in the only shuffle that moves text, and collisions get a variant number. Documents are
    then grouped by their compact recipes. Lowering ``fingerprint_bits`` increases run time but
    never changes the result.

    Null and empty texts are equal, and differ from a single space. Long texts are split into many
    chunks. Empty input returns no rows. Null and duplicate ids are handled by
    ``deduplicate_by_key``.
    """
    chunked = prepare_texts(docs).mapInArrow(
        _chunk_texts, "doc_id long, digest binary, chunks array<binary>"
    )
    chunks = chunked.select(
        "doc_id", "digest", F.posexplode("chunks").alias("place", "chunk")
    )
    fingerprint = F.shiftrightunsigned(F.xxhash64("chunk"), 64 - fingerprint_bits)
    chunks = chunks.withColumn("fingerprint", fingerprint)

    chunk_ref = F.struct(
        "place", F.struct("fingerprint", "variant").alias("identifier")
    )
    recipes = materialise(
        chunks.join(
            _resolve_fingerprint_collisions(chunks), ["fingerprint", "chunk"], "left"
        )
        .fillna({"variant": 0})
        .groupBy("doc_id", "digest")
        .agg(F.sort_array(F.collect_list(chunk_ref))["identifier"].alias("recipe"))
    )
    # Materialise so that the join below can split partitions skewed by a heavily duplicated recipe.
    duplicate_groups = materialise(
        recipes.groupBy("recipe")
        .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("size"))
        .filter("size > 1")
    )
    keep_id = F.coalesce("first_id", "doc_id")
    return recipes.join(duplicate_groups, "recipe", "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
        (F.col("doc_id") == keep_id).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Keep the lowest-id document in each group of exact duplicates, preserving all columns."""
    docs = deduplicate_by_key(docs)
    return filter_kept_documents(docs, find_exact_duplicates(docs))


def _resolve_fingerprint_collisions(chunks: DataFrame) -> DataFrame:
    """Number the distinct chunks that share a fingerprint from 1, omitting the smallest chunk."""
    chunks_by_fingerprint = chunks.groupBy("fingerprint").agg(
        F.collect_set("chunk").alias("contents")
    )
    variants = materialise(
        chunks_by_fingerprint.filter(F.size("contents") > 1)
        .select(
            "fingerprint",
            F.posexplode(F.sort_array("contents")).alias("variant", "chunk"),
        )
        .filter("variant > 0")
    )
    can_broadcast = variants.count() * MAX_CHUNK_BYTES <= BROADCAST_LIMIT
    return F.broadcast(variants) if can_broadcast else variants


def _chunk_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in slice_text_batches(batches):
        content, offsets = _collapse_spaces(*from_binary(rows["text"]))
        chunk_ends, chunk_counts = find_chunk_boundaries(content, offsets)
        digests = [
            hashlib.sha256(text).digest() for text in np.split(content, offsets[1:-1])
        ]
        chunks = to_binary(content, np.array([0, *chunk_ends]))
        yield pa.record_batch(
            {
                "doc_id": rows["doc_id"],
                "digest": digests,
                "chunks": to_lists(chunks, counts_to_offsets(chunk_counts)),
            }
        )


def _collapse_spaces(
    content: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    content = content.copy()
    content[(content >= ord("\t")) & (content <= ord("\r"))] = ord(" ")
    is_space = content == ord(" ")
    drop_indices = np.setdiff1d(
        np.flatnonzero(is_space[1:] & is_space[:-1]) + 1, offsets
    )
    return np.delete(content, drop_indices), offsets - np.searchsorted(
        drop_indices, offsets
    )


def find_chunk_boundaries(
    content: np.ndarray, offsets: np.ndarray
) -> tuple[list[int], list[int]]:
    """Return all chunk end offsets and the chunk count per text. An empty text has one chunk.

    A boundary depends only on the bytes just before it, so an edit changes only nearby chunks.
    """
    # The gear hash sums the table values of the most recent bytes, each shifted by its distance.
    # Every iteration doubles the window size.
    hashes, window = _GEAR_TABLE[content], 1
    while window < _GEAR_WINDOW:
        hashes[window:] += hashes[:-window] << np.uint32(window)
        window *= 2
    candidates = iter((np.flatnonzero(hashes < 2 ** (32 - _ZERO_BITS)) + 1).tolist())

    chunk_ends = []
    chunk_counts = []
    end = 0
    candidate = 0
    for text_end in offsets[1:].tolist():
        first_chunk_index = len(chunk_ends)
        while len(chunk_ends) == first_chunk_index or end < text_end:
            while candidate < min(end + MIN_CHUNK_BYTES, text_end):
                candidate = next(candidates, len(content))
            end = min(candidate, end + MAX_CHUNK_BYTES, text_end)
            chunk_ends.append(end)
        chunk_counts.append(len(chunk_ends) - first_chunk_index)
    return chunk_ends, chunk_counts
