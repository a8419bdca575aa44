"""Sequence packing of tokenized documents into balanced windows by Karmarkar-Karp differencing."""

import heapq
from bisect import insort
from collections.abc import Iterator, Sequence
from itertools import chain
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.arrays import (
    from_binary,
    counts_to_offsets,
    concat_ranges,
    slice_text_batches,
    to_binary,
)
from tripmart.llm.tables import prepare_texts, measure
from tripmart.llm.tokens import ENCODER_SLICE_BYTES, ID_TYPE, Encoder, Vocabulary

# A window during packing: its load (token count) and the indices of its pieces.
Window = tuple[int, list[int]]

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
# Approximate size limits for a pool, a hash bucket of pieces that is packed independently.
_POOL_BYTES = 2**23
_POOL_DOCUMENTS = 2**14
# Minimum fractional increase in the window count between packing attempts.
_MIN_GROWTH_RATE = 0.004


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    capacity: int = 2048,
    max_padding: float = 0.005,
) -> DataFrame:
    """Tokenize documents, append ``end_id``, and pack into sequences of up to ``capacity`` tokens.

    Each document fills as many full sequences as possible, and the remainders are packed together
    by differencing. If the unused fraction exceeds ``max_padding``, the shortest sequences are
    split to fill the largest gaps. With ``max_padding=1``, a document that fits is never split.

    Returns one row per piece: ``doc_id``, the piece's ``start`` and ``length`` in its document,
    the document's ``doc_tokens``, the 32-bit token ``ids``, and the assigned ``sequence_id`` and
    ``offset``. Sequence ids are unique but not consecutive, and the result is independent of input
    partitioning. Token ids are shuffled once, and even a very long document is spread across tasks.

    A null or empty text produces only ``end_id``, and empty input returns no rows. Ties in piece
    length are broken by document id. Null and duplicate ids are handled by ``deduplicate_by_key``.
    """
    if capacity < 1 or not 0 <= max_padding <= 1:
        raise ValueError(
            "A sequence must hold at least one id, and padding is a share."
        )
    texts = prepare_texts(docs)
    doc_count, total_bytes = measure(texts)
    pool_count = max(doc_count // _POOL_DOCUMENTS, total_bytes // _POOL_BYTES) + 1
    token_dtype = vocabulary.narrowest_type(end_id)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in slice_text_batches(batches, ENCODER_SLICE_BYTES):
            encoder = encoder or Encoder(vocabulary, end_id)
            ids, offsets = encoder.encode(batch["text"])
            yield _split_to_capacity(batch["doc_id"].to_numpy(), ids, offsets, capacity)

    def pack(pool: pa.Table) -> pa.Table:
        packed = _pack_pool(pool, token_dtype, capacity, max_padding)
        packed["sequence_id"] = (
            packed["sequence_id"] * pool_count + pool["pool"][0].as_py()
        )
        return pa.table(packed)

    return (
        texts.mapInArrow(tokenize_and_split, _PIECE_SCHEMA)
        .withColumn("pool", F.pmod(F.xxhash64("doc_id", "start"), F.lit(pool_count)))
        .groupBy("pool")
        .applyInArrow(pack, f"{_PIECE_SCHEMA}, sequence_id long, offset long")
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Concatenate the pieces from :func:`pack_documents` into model input sequences.

    Returns ``sequence_id``, ``n_tokens`` excluding padding, the pieces' ``doc_ids`` and ``offsets``
    (for attention masks) and the 32-bit token ``ids``. Sequences are padded to ``capacity`` with
    ``pad_id``, unless their length is a power of two, which is already a usable shape.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces
    )
    pad_length = F.when(F.bit_count("n_tokens") == 1, 0).otherwise(
        capacity - F.col("n_tokens")
    )
    byte_length = (F.col("n_tokens") + pad_length).cast("int") * np.dtype(
        ID_TYPE
    ).itemsize
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
        F.rpad(
            token_ids, byte_length, F.lit(np.array(pad_id, ID_TYPE).tobytes())
        ).alias("ids"),
    )


def difference(lengths: Sequence[int], window_count: int) -> list[Window]:
    """Partition pieces into ``window_count`` windows using the largest differencing method.

    Each piece starts as its own partition. The two partitions with the largest spread between
    maximum and minimum window load are merged, pairing the fullest windows of one with the emptiest
    of the other, until one remains. A partition stores only its non-empty windows, sorted by load.
    """
    heap = [
        (-length, piece, [(length, [piece])]) for piece, length in enumerate(lengths)
    ]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, tiebreaker, windows), (_, _, other_windows) = heapq.heappop(
            heap
        ), heapq.heappop(heap)
        if len(windows) < len(other_windows):
            windows, other_windows = other_windows, windows
        # The fullest windows pair with implicit empty ones, so only the least loaded need merging.
        pair_count = max(len(windows) + len(other_windows) - window_count, 0)
        merged = [
            (load + other_load, pieces + other_pieces)
            for (load, pieces), (other_load, other_pieces) in zip(
                windows, other_windows[:pair_count][::-1]
            )
        ]
        del windows[:pair_count]
        for window in merged + other_windows[pair_count:]:
            insort(windows, window, key=itemgetter(0))
        min_load = windows[0][0] if len(windows) == window_count else 0
        heapq.heappush(heap, (min_load - windows[-1][0], tiebreaker, windows))
    return heap[0][2] if heap else []


def fill_windows(lengths: Sequence[int], capacity: int) -> list[Window]:
    """Run differencing with the minimum window count, adding windows until none overflows."""
    window_count, excess = 0, sum(lengths)
    windows: list[Window] = []
    while excess:
        window_count += max(
            -(-excess // capacity), int(window_count * _MIN_GROWTH_RATE)
        )
        windows = difference(lengths, window_count)
        excess = sum(max(load - capacity, 0) for load, _ in windows)
    return windows


def _split_to_capacity(
    doc_ids: np.ndarray, ids: np.ndarray, offsets: np.ndarray, capacity: int
) -> pa.RecordBatch:
    doc_tokens = np.diff(offsets)
    piece_counts = -(-doc_tokens // capacity)
    starts = concat_ranges(np.zeros_like(piece_counts), piece_counts) * capacity
    doc_tokens = np.repeat(doc_tokens, piece_counts)
    lengths = np.minimum(doc_tokens - starts, capacity)
    return pa.record_batch(
        {
            "doc_id": np.repeat(doc_ids, piece_counts),
            "start": starts,
            "length": lengths,
            "doc_tokens": doc_tokens,
            "ids": to_binary(ids, counts_to_offsets(lengths)),
        }
    )


def _pack_pool(
    pool: pa.Table, token_dtype: str, capacity: int, max_padding: float
) -> dict:
    """Pack one pool and return its pieces as a dict of columns, with zero-based sequence ids."""
    pool = pool.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    assignments = _assign_to_sequences(
        pool["length"].to_pylist(), capacity, max_padding
    )
    rows, piece_offsets, lengths, sequence_ids, sequence_offsets = np.array(
        sorted(assignments)
    ).T
    ids, _ = from_binary(pool["ids"], token_dtype)
    return {
        "doc_id": pool["doc_id"].take(rows),
        "start": pool["start"].to_numpy()[rows] + piece_offsets,
        "length": lengths,
        "doc_tokens": pool["doc_tokens"].take(rows),
        "ids": to_binary(ids.astype(ID_TYPE), counts_to_offsets(lengths)),
        "sequence_id": sequence_ids,
        "offset": sequence_offsets,
    }


def _assign_to_sequences(
    lengths: list[int], capacity: int, max_padding: float
) -> list[tuple[int, ...]]:
    """Return (piece index, piece offset, length, sequence id, sequence offset) per fragment."""
    partial_pieces = [
        piece for piece, length in enumerate(lengths) if length < capacity
    ]
    packed_windows = fill_windows(
        [lengths[piece] for piece in partial_pieces], capacity
    )
    windows = [
        sorted(partial_pieces[index] for index in indices)
        for _, indices in packed_windows
    ]
    windows += [[piece] for piece, length in enumerate(lengths) if length == capacity]
    unused_capacity = len(windows) * capacity - sum(lengths)
    surplus_count = max(
        int(unused_capacity - max_padding * len(windows) * capacity) // capacity, 0
    )

    assignments = []
    loads = [0] * (len(windows) - surplus_count)

    def assign_fragment(piece: int, piece_offset: int, sequence_id: int) -> int:
        length = min(lengths[piece] - piece_offset, capacity - loads[sequence_id])
        assignments.append(
            (piece, piece_offset, length, sequence_id, loads[sequence_id])
        )
        loads[sequence_id] += length
        return length

    # Windows are sorted by load: surplus windows first, then those with the most free space.
    for sequence_id, pieces in enumerate(windows[surplus_count:]):
        for piece in pieces:
            assign_fragment(piece, 0, sequence_id)
    sequence_id = 0
    for piece in chain.from_iterable(windows[:surplus_count]):
        piece_offset = 0
        while piece_offset < lengths[piece]:
            piece_offset += assign_fragment(piece, piece_offset, sequence_id)
            sequence_id += loads[sequence_id] == capacity
    return assignments
