"""Shuffling very many small records of whole numbers, packed into parcels instead of a row each.

A parcel holds the records that a task sends to one destination at a time. Each field is stored as
its distance from a base, in as few bytes as the largest distance needs.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.arrays import from_binary, run_offsets, to_binary
from tripmart.llm.words import mix64

# Maps each field name to an array of signed 64-bit integers.
Records = dict[str, np.ndarray]


@dataclass(frozen=True)
class BatchedShuffle:
    """Hash-partitions records by key across ``buckets`` tasks.

    Blocks get smaller as a task's fan-out grows. Above ``max_destinations``, they are therefore
    first shuffled to a hub, an intermediate partition that repacks them for a range of buckets.
    """

    buckets: int
    fields: tuple[str, ...]
    max_destinations: int = 2**14

    @property
    def schema(self) -> str:
        """The DDL schema of the packed blocks."""
        fields = (f"{name}_base long, {name} binary" for name in self._carried)
        return f"destination int, count long, {', '.join(fields)}"

    @property
    def _carried(self) -> tuple[str, ...]:
        return ("bucket", *self.fields)

    @property
    def _buckets_per_hub(self) -> int:
        return -(-self.buckets // self.max_destinations)

    def pack(self, keys: np.ndarray, records: Records) -> Iterator[pa.RecordBatch]:
        """Pack ``records`` into blocks, bucketed by the hash of their 64-bit ``keys``."""
        buckets = mix64(keys.view(np.uint64)) % np.uint64(self.buckets)
        return self._pack(
            {**records, "bucket": buckets.view(np.int64)}, self._buckets_per_hub
        )

    def deliver(
        self,
        blocks: DataFrame,
        process_bucket: Callable[[Records], Iterator[pa.RecordBatch]],
        schema: str,
    ) -> DataFrame:
        """Shuffle ``blocks`` and call ``process_bucket`` with each non-empty bucket's records."""

        def repack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                records = _unpack([batch], self._carried)
                records["bucket"] += (
                    batch["destination"][0].as_py() * self._buckets_per_hub
                )
                yield from self._pack(records, 1)

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if partition_batches := list(batches):
                yield from process_bucket(_unpack(partition_batches, self.fields))

        if self._buckets_per_hub > 1:
            intermediate_blocks = blocks.repartitionById(
                self.max_destinations, F.col("destination")
            )
            blocks = intermediate_blocks.mapInArrow(repack, self.schema)
        bucketed_blocks = blocks.repartitionById(self.buckets, F.col("destination"))
        return bucketed_blocks.mapInArrow(process_partition, schema)

    def _pack(
        self, records: Records, buckets_per_block: int
    ) -> Iterator[pa.RecordBatch]:
        """Build one block per range of ``buckets_per_block`` buckets, renumbering them from 0."""
        if not len(records["bucket"]):
            return
        destinations, local_buckets = np.divmod(
            records["bucket"].astype(np.int32), buckets_per_block
        )
        order = np.argsort(
            destinations.astype(np.min_scalar_type(self.buckets)), kind="stable"
        )
        offsets = run_offsets(destinations[order])
        blocks = {
            "destination": destinations[order[offsets[:-1]]],
            "count": np.diff(offsets),
        }
        for name in self._carried:
            values = (local_buckets if name == "bucket" else records[name]).astype(
                "<i8", copy=False
            )
            base = values.min()
            blocks[f"{name}_base"] = np.full(len(offsets) - 1, base)
            blocks[name] = to_binary(_pack_low_bytes(values - base, order), offsets)
        yield pa.record_batch(blocks)


def _pack_low_bytes(deltas: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Reorder ``deltas`` by ``order`` and drop the high bytes that are zero in every value."""
    width = (int(deltas.view("<u8").max()).bit_length() + 7) // 8
    return (deltas[order] if width else deltas).view(np.uint8).reshape(-1, 8)[:, :width]


def _unpack(batches: list[pa.RecordBatch], fields: tuple[str, ...]) -> Records:
    blocks = pa.Table.from_batches(batches)
    records = {}
    counts = blocks["count"].to_numpy()
    for name in fields:
        widths = pc.binary_length(blocks[name]).to_numpy() // counts
        deltas = np.zeros((counts.sum(), 8), np.uint8)
        for width in np.unique(widths[widths > 0]):
            packed_bytes, _ = from_binary(blocks[name].filter(widths == width))
            deltas[np.repeat(widths == width, counts), :width] = packed_bytes.reshape(
                -1, width
            )
        bases = np.repeat(blocks[f"{name}_base"].to_numpy(), counts)
        records[name] = deltas.view("<i8").ravel() + bases
    return records
