"""Substring deduplication using Rabin-Karp hashes of sliding word windows."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tripmart.llm.arrays import (
    counts_to_offsets,
    concat_ranges,
    run_offsets,
    slice_text_batches,
    to_lists,
)
from tripmart.llm.parcels import BatchedShuffle, Records
from tripmart.llm.tables import prepare_texts, measure, materialise
from tripmart.llm.words import RollingHash, mix64, split_words

# Equivalent DuckDB query, for 20-word windows over a ``documents`` table with unique ids.
KEPT_WORDS_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS content
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
    QUALIFY count(*) OVER ahead = 20
), repeats AS (
    SELECT doc_id, place FROM windows
    QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, place) > 1
), covered AS (
    SELECT doc_id, unnest(range(place, place + 20)) AS place FROM repeats
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM words ANTI JOIN covered USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id,
       len(words) AS n_words,
       len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
"""

BUCKET_BYTES = 2**23

_SLICE_BYTES = 2**22
_SPANS_TYPE = "array<struct<start: int, stop: int>>"


def find_repeated_spans(
    docs: DataFrame, width: int = 20, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Find the spans covered by windows of ``width`` words that also occur earlier in the corpus.

    Occurrences are ordered by document id, then by start position. Returns ``doc_id`` and
    ``spans`` for each document with duplicates. Spans are sorted, maximal, half-open intervals
    ``[start, stop)`` of zero-based word indices.

    Windows are considered equal if they share a bucket and a 64-bit hash. A second hash selects
    the bucket, which holds the windows for ``bucket_bytes`` of text and uses about 20 times that
    much memory. With the defaults, the collision probability per window is below 1e-12 at any
    corpus size. Windows are deduplicated within each text slice before the shuffle, so even the
    most frequent passage does not skew its bucket.

    Texts shorter than ``width`` words have no windows. Null and duplicate ids are handled by
    ``deduplicate_by_key``.
    """
    return _find_spans(prepare_texts(docs), width, bucket_bytes)


def remove_repeated_spans(
    docs: DataFrame, width: int = 20, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Remove the spans found by :func:`find_repeated_spans` from each document.

    Returns ``doc_id``, ``n_words``, ``n_removed``, ``spans`` and ``text``, the remaining words
    joined by single spaces. Null or blank texts have no words, and empty input produces no rows.
    """
    texts = prepare_texts(docs)
    spans = materialise(_find_spans(texts, width, bucket_bytes))
    return texts.join(spans, "doc_id", "left").mapInArrow(
        _remove_spans,
        f"doc_id long, n_words long, n_removed long, spans {_SPANS_TYPE}, text string",
    )


def _find_spans(texts: DataFrame, width: int, bucket_bytes: int) -> DataFrame:
    """Shuffle windows by content to find duplicates, then by document to merge those into spans."""
    if width < 1:
        raise ValueError("A window must hold at least one word.")
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = max(measure(texts)[1] // bucket_bytes + 1, num_partitions)
    content_shuffle = BatchedShuffle(
        num_buckets, ("doc_id", "start", "hash", "is_repeat")
    )
    document_shuffle = BatchedShuffle(num_buckets, ("doc_id", "start"))

    def emit_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            windows, bucket_hashes = _hash_windows(batch, width)
            windows["is_repeat"] = is_repeat = _mark_duplicate_windows(windows)
            yield from content_shuffle.pack(
                bucket_hashes[~is_repeat], _take(windows, ~is_repeat)
            )
            # Duplicates within the slice are already confirmed, so any bucket can forward them.
            duplicates = _take(windows, is_repeat)
            duplicates["hash"][:] = 0
            yield from content_shuffle.pack(duplicates["doc_id"], duplicates)

    def find_duplicates(windows: Records) -> Iterator[pa.RecordBatch]:
        is_repeat = windows["is_repeat"] == 1
        is_candidate = windows["is_repeat"] == 0
        is_repeat[is_candidate] = _mark_duplicate_windows(_take(windows, is_candidate))
        duplicates = _take(windows, is_repeat)
        return document_shuffle.pack(duplicates["doc_id"], duplicates)

    packed_windows = texts.mapInArrow(emit_windows, content_shuffle.schema)
    return document_shuffle.deliver(
        content_shuffle.deliver(
            packed_windows, find_duplicates, document_shuffle.schema
        ),
        lambda duplicates: _merge_windows(duplicates, width),
        f"doc_id long, spans {_SPANS_TYPE}",
    )


def _hash_windows(batch: pa.RecordBatch, width: int) -> tuple[Records, np.ndarray]:
    """Return each window's ``doc_id``, ``start`` and ``hash``, plus an independent bucket hash."""
    words = split_words(batch["text"])
    positions, offsets = words.windows(width)
    word_hashes = words.hashes()
    windows = {
        "doc_id": np.repeat(batch["doc_id"].to_numpy(), np.diff(offsets)),
        "start": positions - np.repeat(words.offsets[:-1], np.diff(offsets)),
        "hash": RollingHash(word_hashes).of(positions, width).view(np.int64),
    }
    return windows, RollingHash(mix64(word_hashes)).of(positions, width)


def _take(windows: Records, mask: np.ndarray) -> Records:
    return {name: values[mask] for name, values in windows.items()}


def _mark_duplicate_windows(windows: Records) -> np.ndarray:
    """Return a mask that flags every window except the earliest occurrence of each hash."""
    codes = pa.array(windows["hash"]).dictionary_encode().indices.to_numpy()
    candidates = np.flatnonzero(np.bincount(codes)[codes] > 1)
    sort_keys = (
        windows["start"][candidates],
        windows["doc_id"][candidates],
        codes[candidates],
    )
    order = candidates[np.lexsort(sort_keys)]
    is_repeat = np.zeros(len(codes), bool)
    is_repeat[order[1:]] = codes[order[1:]] == codes[order[:-1]]
    return is_repeat


def _merge_windows(duplicates: Records, width: int) -> Iterator[pa.RecordBatch]:
    """Merge each document's overlapping or adjacent duplicate windows into spans."""
    order = np.lexsort((duplicates["start"], duplicates["doc_id"]))
    doc_ids = duplicates["doc_id"][order]
    starts = duplicates["start"][order]
    cumulative_gaps = np.cumsum(np.diff(starts, prepend=0) > width)
    runs = run_offsets(doc_ids, cumulative_gaps)
    bounds = np.array([starts[runs[:-1]], starts[runs[1:] - 1] + width], np.int32)
    spans = pa.StructArray.from_arrays(bounds, ["start", "stop"])
    span_doc_ids = doc_ids[runs[:-1]]
    offsets = run_offsets(span_doc_ids)
    yield pa.record_batch(
        {"doc_id": span_doc_ids[offsets[:-1]], "spans": to_lists(spans, offsets)}
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        words = split_words(batch["text"])
        spans = batch["spans"].flatten()
        span_counts = batch["spans"].value_lengths().fill_null(0).to_numpy()
        starts = spans.field("start").to_numpy()
        stops = spans.field("stop").to_numpy()
        keep_mask = np.ones(len(words.codes), bool)
        keep_mask[
            concat_ranges(
                np.repeat(words.offsets[:-1], span_counts) + starts, stops - starts
            )
        ] = False
        kept_offsets = counts_to_offsets(keep_mask)[words.offsets]
        kept_words = to_lists(
            words.vocabulary.take(words.codes[keep_mask]), kept_offsets
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": np.diff(words.offsets),
                "n_removed": np.diff(words.offsets - kept_offsets),
                "spans": to_lists(spans, counts_to_offsets(span_counts)),
                "text": pc.binary_join(
                    kept_words, pa.scalar(" ", words.vocabulary.type)
                ),
            }
        )
