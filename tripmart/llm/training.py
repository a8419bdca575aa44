"""Shared text classifier utilities: sparse features, bounded sampling, fitting and scoring."""

import pickle
from collections.abc import Callable, Iterator, Sequence
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.arrays import counts_to_offsets, run_offsets, slice_text_batches
from tripmart.llm.tables import prepare_texts
from tripmart.operators.broadcast import broadcast_if_few_rows


class Features(NamedTuple):
    """A sparse CSR matrix with one row per text. Column indices are unique within each row."""

    columns: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def count(cls, rows: np.ndarray, columns: np.ndarray, row_count: int) -> "Features":
        """Build a matrix that counts the occurrences of each (row, column) pair."""
        cell_keys = np.sort((rows << 32) | columns)
        runs = run_offsets(cell_keys)
        cell_keys = cell_keys[runs[:-1]]
        offsets = np.searchsorted(cell_keys, np.arange(row_count + 1) << 32)
        return cls(
            cell_keys.astype(np.int32), np.diff(runs).astype(np.float32), offsets
        )

    @classmethod
    def stack(cls, parts: Sequence["Features"]) -> "Features":
        """Stack feature matrices vertically."""
        columns, values, offsets = zip(*parts)
        lengths = np.concatenate([np.diff(bounds) for bounds in offsets])
        return cls(
            np.concatenate(columns), np.concatenate(values), counts_to_offsets(lengths)
        )

    def row(self, index: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the column indices and values of one row."""
        row_slice = slice(self.offsets[index], self.offsets[index + 1])
        return self.columns[row_slice].astype(np.intp), self.values[row_slice]


class SampleLimits(NamedTuple):
    """The maximum number of labelled documents and total text bytes in a training sample."""

    documents: int = 20_000
    text_bytes: int = 2**25


def hashes_to_columns(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Map well-mixed 64-bit hashes to column indices in ``[0, 2**bits)``."""
    return (hashes >> np.uint64(64 - bits)).view(np.int64)


def sigmoid(margins: np.ndarray | float) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * np.asarray(margins, np.float64))


def shuffle_example_indices(
    num_examples: int, epochs: int, least_steps: int
) -> np.ndarray:
    """Return example indices shuffled per epoch, adding epochs if needed to reach ``least_steps``."""
    rng = np.random.default_rng(0)
    epochs = max(epochs, -(-least_steps // num_examples))
    return np.concatenate([rng.permutation(num_examples) for _ in range(epochs)])


def draw_training_sample(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits
) -> DataFrame:
    """Sample complete labelled texts in ``doc_id`` hash order, up to ``limits``.

    ``labels`` has ``doc_id`` and ``label``. Null labels are ignored and duplicates count once.
    Documents with conflicting labels, or that individually exceed the byte limit, are excluded.
    Sampling uses only ids and sizes, so only the selected texts are transferred.
    """
    texts = prepare_texts(docs)
    consistent_labels = (
        labels.groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
    )
    sort_keys = F.xxhash64("doc_id"), "doc_id"
    # An unpartitioned window is safe here because it runs after the limit.
    sampled_labels = (
        texts.select("doc_id", F.octet_length("text").alias("size"))
        .filter(F.col("size") <= limits.text_bytes)
        .join(consistent_labels, "doc_id")
        .orderBy(*sort_keys)
        .limit(limits.documents)
        .withColumn("size", F.sum("size").over(Window.orderBy(*sort_keys)))
        .filter(F.col("size") <= limits.text_bytes)
        .select("doc_id", "label")
    )
    return texts.join(broadcast_if_few_rows(sampled_labels, limits.documents), "doc_id")


def fit_on_sample(
    sample: DataFrame, fit: Callable[[pa.Array, np.ndarray], dict[str, Any]]
) -> dict[str, Any] | None:
    """Run ``fit`` on one executor with a bounded sample's texts and labels, sorted by ``doc_id``.

    Returns the fitted parameters, or ``None`` if the sample is empty.
    """

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if buffered_batches := list(batches):
            examples = pa.concat_batches(buffered_batches).sort_by("doc_id")
            buffered_batches.clear()
            parameters = fit(
                examples["text"], examples["label"].to_numpy(zero_copy_only=False)
            )
            yield pa.record_batch({"parameters": [pickle.dumps(parameters)]})

    results = (
        sample.repartition(1).mapInArrow(fit_partition, "parameters binary").collect()
    )
    return pickle.loads(results[0][0]) if results else None


def slice_texts(texts: pa.Array, max_bytes: int = 2**20) -> Iterator[pa.Array]:
    """Split texts into slices small enough to featurize in one pass."""
    return (
        batch["text"]
        for batch in slice_text_batches([pa.record_batch({"text": texts})], max_bytes)
    )
