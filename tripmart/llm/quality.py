"""Text quality scoring using logistic regression on hashed word n-grams, trained with FTRL."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.arrays import (
    from_binary,
    counts_to_offsets,
    offsets_to_row_indices,
    row_sums,
)
from tripmart.llm.ftrl import Ftrl
from tripmart.llm.tables import clean_text
from tripmart.llm.training import (
    Features,
    SampleLimits,
    fit_on_sample,
    slice_texts,
    sigmoid,
    hashes_to_columns,
    draw_training_sample,
    shuffle_example_indices,
)
from tripmart.llm.words import RollingHash, mix64, split_words

# A word shape has one symbol per run of capitals, other letters, digits or identical punctuation.
_SHAPE_SYMBOLS = np.arange(256, dtype=np.uint64)
_SHAPE_SYMBOLS[ord("A") : ord("Z") + 1] = ord("A")
_SHAPE_SYMBOLS[ord("a") : ord("z") + 1] = _SHAPE_SYMBOLS[0x80:] = ord("a")
_SHAPE_SYMBOLS[ord("0") : ord("9") + 1] = ord("0")


@dataclass(frozen=True)
class QualitySettings:
    """Feature settings, FTRL hyperparameters, and size limits for the labelled sample."""

    longest_ngram: int = 2
    hash_bits: int = 20
    epochs: int = 3
    rate: float = 2.0
    l1: float = 0.05
    l2: float = 0.02
    sample: SampleLimits = SampleLimits()


@dataclass(frozen=True)
class QualityModel:
    """A sparse logistic regression model: non-zero weights, their columns, and the intercept."""

    settings: QualitySettings
    columns: np.ndarray
    weights: np.ndarray
    intercept: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return each text's probability of label 1, as the sigmoid of a sparse dot product."""
        weights = np.zeros(2**self.settings.hash_bits)
        weights[self.columns] = self.weights
        feature_batches = (
            extract_ngram_features(batch, self.settings) for batch in slice_texts(texts)
        )
        margins = [
            row_sums(weights[batch.columns] * batch.values, batch.offsets)
            for batch in feature_batches
        ]
        return sigmoid(np.concatenate(margins) + self.intercept)

    def score(self) -> Column:
        """Return a column with the probability of label 1 for each row's full ``text``.

        A null or blank text has no features, so its score depends only on the intercept.
        """

        @F.arrow_udf("double")
        def quality(texts: pa.Array) -> pa.Array:
            return pa.array(self.probabilities(texts))

        return quality(clean_text())


def train_quality(
    docs: DataFrame, labels: DataFrame, settings: QualitySettings = QualitySettings()
) -> QualityModel:
    """Train a classifier on the ``docs`` whose ``doc_id`` has ``label`` 0 or 1 in ``labels``.

    See ``draw_training_sample`` for how null, duplicate and conflicting labels are handled. If no
    label is usable, every text scores 0.5.
    """
    sample = draw_training_sample(
        docs, labels.filter("label IN (0, 1)"), settings.sample
    )
    params = fit_on_sample(
        sample, lambda texts, targets: _fit(texts, targets, settings)
    )
    default_params = {
        "columns": np.zeros(0, np.int64),
        "weights": np.zeros(0),
        "intercept": 0.0,
    }
    return QualityModel(settings, **(params or default_params))


def extract_ngram_features(texts: pa.Array, settings: QualitySettings) -> Features:
    """Extract word and word shape n-grams, weighted by the square root of relative frequency.

    Shapes let the model generalise low-quality patterns to unseen words. For the same reason, only
    the first occurrence of a word n-gram in a text counts in its own column, and its repeats count
    in a column shared by all n-grams of that length.
    """
    words = split_words(texts)
    word_hasher = RollingHash(words.hashes())
    shape_hasher = RollingHash(_hash_word_shapes(words.vocabulary)[words.codes])
    rows, hashes = [], []
    for length in range(1, settings.longest_ngram + 1):
        starts, offsets = words.windows(length)
        row_indices = offsets_to_row_indices(offsets)
        ngrams = word_hasher.of(starts, length)
        ngrams[_is_repeat(ngrams + row_indices.view(np.uint64))] = length
        rows += [row_indices, row_indices]
        hashes += [ngrams, shape_hasher.of(starts, length)]
    columns = hashes_to_columns(mix64(np.concatenate(hashes)), settings.hash_bits)
    counts = Features.count(np.concatenate(rows), columns, len(texts))
    totals = np.repeat(row_sums(counts.values, counts.offsets), np.diff(counts.offsets))
    return counts._replace(values=np.sqrt(counts.values / totals))


def _is_repeat(values: np.ndarray) -> np.ndarray:
    # Codes are assigned in order of first appearance, so only a new value raises the running max.
    codes = pa.array(values).dictionary_encode().indices.to_numpy()
    return np.diff(np.maximum.accumulate(codes), prepend=-1) == 0


def _hash_word_shapes(words: pa.Array) -> np.ndarray:
    word_bytes, offsets = from_binary(words)
    symbols = _SHAPE_SYMBOLS[word_bytes]
    is_run_start = np.append(symbols != np.roll(symbols, 1), True)
    is_run_start[offsets] = True
    shape_offsets = counts_to_offsets(is_run_start)[offsets]
    return mix64(
        RollingHash(mix64(symbols[is_run_start[:-1]])).of(
            shape_offsets[:-1], np.diff(shape_offsets)
        )
    )


def _fit(texts: pa.Array, targets: np.ndarray, settings: QualitySettings) -> dict:
    features = Features.stack(
        [extract_ngram_features(batch, settings) for batch in slice_texts(texts)]
    )
    intercept_column = 2**settings.hash_bits
    optimiser = Ftrl(intercept_column + 1, settings.rate, 1.0, settings.l1, settings.l2)
    for example in shuffle_example_indices(
        len(texts), settings.epochs, least_steps=3000
    ):
        columns, values = features.row(example)
        columns = np.append(columns, intercept_column)
        values = np.append(values, np.float32(1))
        weights = optimiser.weights(columns)
        error = float(sigmoid(weights @ values) - targets[example])
        optimiser.update(columns, weights, error * values)
    weights = optimiser.weights()
    columns = np.flatnonzero(weights[:intercept_column])
    return {
        "columns": columns,
        "weights": weights[columns],
        "intercept": float(weights[-1]),
    }
