"""Toxicity scoring with a factorization machine over hashed terms.

A text's margin is the sum of an intercept, a linear weight for each term, and the dot product of
the latent factors for each pair of terms. These pairwise interactions can capture that an insult
combined with a group mention is more toxic than either alone, and are computed in time linear in
the number of terms (Rendle, 2010).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.arrays import (
    counts_to_offsets,
    concat_ranges,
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
from tripmart.llm.words import hash_strings, split_words


@dataclass(frozen=True)
class ToxicitySettings:
    """Model size, training hyperparameters and training sample limits.

    ``min_evidence`` is the likelihood-ratio statistic above which a term is considered informative.
    """

    hash_bits: int = 22
    stem_lengths: tuple[int, ...] = (4,)
    rank: int = 8
    min_documents: int = 2
    min_evidence: float = 9.0
    epochs: int = 4
    dropout: float = 0.1
    rate: float = 0.5
    l1: float = 0.3
    factor_rate: float = 0.1
    factor_l2: float = 1e-3
    sample: SampleLimits = SampleLimits(text_bytes=2**26)


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model with the salience, weight and factors of each term, sorted by hash column."""

    settings: ToxicitySettings
    columns: np.ndarray
    salience: np.ndarray
    weights: np.ndarray
    factors: np.ndarray
    intercept: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        column_index = _build_column_index(self.columns, self.settings.hash_bits)
        squared_norms = np.square(self.factors).sum(axis=1)
        margins = []
        for batch in slice_texts(texts):
            features = extract_term_features(batch, self.settings)
            terms, inputs, offsets = _build_model_inputs(
                features, column_index, self.salience
            )
            term_scores = row_sums(
                inputs * (self.weights[terms] - inputs * squared_norms[terms] / 2),
                offsets,
            )
            factor_sums = row_sums(self.factors[terms] * inputs[:, None], offsets)
            margins.append(term_scores + np.square(factor_sums).sum(axis=1) / 2)
        return sigmoid(np.concatenate(margins) + self.intercept)

    def score(self) -> Column:
        """Return a column with the probability of label 1 for each row's full ``text``.

        Null or blank texts have no terms, so their score depends only on the intercept.
        """

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            return pa.array(self.probabilities(texts))

        return toxicity(clean_text())


def train_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Train a toxicity model on the ``docs`` whose ``doc_id`` has ``label`` 0 or 1 in ``labels``.

    See ``draw_training_sample`` for how null, duplicate and conflicting labels are handled. If
    there are no usable labels, every text scores 0.5.
    """
    sample = draw_training_sample(
        docs, labels.filter("label IN (0, 1)"), settings.sample
    )
    if parameters := fit_on_sample(
        sample, lambda texts, targets: _fit(texts, targets, settings)
    ):
        return ToxicityModel(settings, **parameters)
    empty = np.zeros(0, np.float32)
    return ToxicityModel(settings, empty.astype(int), empty, empty, empty[:, None], 0.0)


def extract_term_features(texts: pa.Array, settings: ToxicitySettings) -> Features:
    """Return hashed counts of each text's lowercase alphanumeric terms and their stems.

    Stems are fixed-length prefixes, which help the model generalize to unseen word forms.
    """
    words = split_words(texts)
    lowercased = pc.utf8_lower(words.vocabulary)
    terms = split_words(pc.replace_substring_regex(lowercased, r"[^\pL\pM\pN]+", " "))
    counts = np.diff(terms.offsets)[words.codes]
    codes = terms.codes[concat_ranges(terms.offsets[words.codes], counts)]
    stems = [
        pc.utf8_slice_codeunits(terms.vocabulary, 0, length)
        for length in settings.stem_lengths
    ]
    hashes = np.concatenate(
        [hash_strings(forms)[codes] for forms in (terms.vocabulary, *stems)]
    )
    rows = np.tile(
        np.repeat(offsets_to_row_indices(words.offsets), counts), 1 + len(stems)
    )
    return Features.count(
        rows, hashes_to_columns(hashes, settings.hash_bits), len(texts)
    )


def _build_column_index(columns: np.ndarray, hash_bits: int) -> np.ndarray:
    """Build a lookup table from each hash column to its index in ``columns``, or -1 if absent."""
    column_index = np.full(2**hash_bits, -1, np.int32)
    column_index[columns] = np.arange(len(columns))
    return column_index


def _build_model_inputs(
    features: Features, column_index: np.ndarray, salience: np.ndarray
) -> Features:
    """Compute the model input for each in-vocabulary term of each text.

    Each text's term vector is L2-normalized so that thousands of benign terms cannot dominate the
    score. Salience is then added so that informative terms are not diluted in long texts.
    """
    terms = column_index[features.columns]
    offsets = counts_to_offsets(terms >= 0)[features.offsets]
    terms = terms[terms >= 0]
    counts = np.diff(offsets)
    normalized_values = np.repeat(
        np.maximum(counts, 1).astype(np.float32) ** -0.5, counts
    )
    return Features(terms, normalized_values + salience[terms], offsets)


def _compute_salience(
    doc_freqs: np.ndarray, class_counts: np.ndarray, min_evidence: float
) -> np.ndarray:
    """Compute each term's salience from its per-class document frequencies.

    Salience is the absolute log ratio of the two class rates, shrunk to zero if evidence is weak.
    """
    priors = (class_counts[:, None] + 1) / (class_counts.sum() + 2)
    expected = doc_freqs.sum(axis=0) * priors
    evidence = 2 * (doc_freqs * np.log(np.maximum(doc_freqs, 1) / expected)).sum(axis=0)
    clean_rate, toxic_rate = doc_freqs / priors + 1
    shrinkage_factor = 1 - min_evidence / np.maximum(evidence, min_evidence)
    return (shrinkage_factor * np.abs(np.log(toxic_rate / clean_rate))).astype(
        np.float32
    )


def _fit(texts: pa.Array, targets: np.ndarray, settings: ToxicitySettings) -> dict:
    # Deduplicate examples so that copies of a text do not count as independent evidence.
    targets = targets.astype(np.int64)
    _, unique_indices = np.unique(
        hash_strings(texts) + targets.view(np.uint64), return_index=True
    )
    parts = [
        extract_term_features(batch, settings)
        for batch in slice_texts(texts.take(unique_indices))
    ]
    targets = targets[unique_indices]

    doc_freqs = np.zeros((2, 2**settings.hash_bits), np.int32)
    row_offset = 0
    for part in parts:
        np.add.at(
            doc_freqs,
            (targets[row_offset + offsets_to_row_indices(part.offsets)], part.columns),
            np.int32(1),
        )
        row_offset += len(part.offsets) - 1
    columns = np.flatnonzero(doc_freqs[0] + doc_freqs[1] >= settings.min_documents)
    class_counts = np.bincount(targets, minlength=2)
    salience = _compute_salience(
        doc_freqs[:, columns], class_counts, settings.min_evidence
    )
    column_index = _build_column_index(columns, settings.hash_bits)
    examples = Features.stack(
        [
            _build_model_inputs(parts.pop(0), column_index, salience)
            for _ in range(len(parts))
        ]
    )
    return {"columns": columns, "salience": salience} | _run_gradient_descent(
        examples, targets, len(columns), settings
    )


def _run_gradient_descent(
    examples: Features,
    targets: np.ndarray,
    num_features: int,
    settings: ToxicitySettings,
) -> dict:
    """Minimize log loss one example at a time, using FTRL for weights and AdaGrad for factors.

    Each step applies dropout to the input terms to prevent co-adaptation.
    """
    rng = np.random.default_rng(0)
    linear_model = Ftrl(num_features + 1, settings.rate, 1.0, settings.l1, 0.0)
    factors = rng.normal(0, 0.01, (num_features, settings.rank)).astype(np.float32)
    squared_gradients = np.full(num_features, 0.1, np.float32)
    for index in shuffle_example_indices(
        len(targets), settings.epochs, least_steps=3000
    ):
        terms, inputs = examples.row(index)
        keep_mask = rng.random(len(terms)) >= settings.dropout
        terms = terms[keep_mask]
        inputs = inputs[keep_mask]
        columns = np.append(terms, num_features)
        values = np.append(inputs, np.float32(1))
        weights = linear_model.weights(columns)
        term_factors = factors.take(terms, axis=0)
        scaled_factors = term_factors * inputs[:, None]
        other_factor_sums = inputs @ term_factors - scaled_factors
        error = float(
            sigmoid(weights @ values + np.vdot(scaled_factors, other_factor_sums) / 2)
            - targets[index]
        )
        linear_model.update(columns, weights, error * values)
        gradients = (
            other_factor_sums * (error * inputs)[:, None]
            + settings.factor_l2 * term_factors
        )
        squared_gradients[terms] += np.einsum("ij,ij->i", gradients, gradients)
        step_sizes = settings.factor_rate / np.sqrt(squared_gradients[terms])
        factors[terms] = term_factors - step_sizes[:, None] * gradients
    weights = linear_model.weights()
    return {
        "weights": weights[:-1],
        "factors": factors,
        "intercept": float(weights[-1]),
    }
