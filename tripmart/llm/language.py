"""Language identification with averaged hashed subword embeddings and a linear softmax classifier.

The model is trained by stochastic gradient descent (Joulin et al., 2016). Part of the sample is
held out for calibration, so a probability threshold means the same for short and long texts.
"""

from dataclasses import dataclass
from itertools import product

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
    to_lists,
)
from tripmart.llm.tables import clean_text
from tripmart.llm.training import (
    Features,
    SampleLimits,
    fit_on_sample,
    slice_texts,
    hashes_to_columns,
    draw_training_sample,
    shuffle_example_indices,
)
from tripmart.llm.words import DEFAULT_BASE, split_words

UNDETERMINED = "und"

# A single space occurs in every language, known or not, so its embedding is fixed at zero.
_PADDING_COLUMN = 0
_CALIBRATION_STRIDE = 8
_EXCERPT_WORDS = (1, 2, 4, 8, 16)
# Calibration multiplies an n-character text's logits by logit_scale * n / (n + length_smoothing).
_LOGIT_SCALE_GRID = np.geomspace(0.25, 16, 13)
_LENGTH_SMOOTHING_GRID = np.geomspace(1, 1024, 11)


@dataclass(frozen=True)
class LanguageSettings:
    """Subword, embedding and training hyperparameters, and size limits for the labelled sample."""

    longest_subword: int = 4
    hash_bits: int = 17
    dimensions: int = 16
    epochs: int = 3
    rate: float = 10.0
    sample: SampleLimits = SampleLimits(documents=10_000, text_bytes=2**23)


@dataclass(frozen=True)
class LanguageModel:
    """A trained classifier: ``languages``, subword ``embeddings``, ``softmax`` weights, and the
    calibration parameters ``sharpness`` (logit scale) and ``doubt`` (length smoothing).
    """

    settings: LanguageSettings
    languages: list[str]
    embeddings: np.ndarray
    softmax: np.ndarray
    sharpness: float = 1.0
    doubt: float = 1.0

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the calibrated probability of each language for each text."""
        logits, char_counts = _compute_logits(
            texts, self.embeddings @ self.softmax, self.settings
        )
        return _calibrated_softmax(logits, char_counts, self.sharpness, self.doubt)

    def identify(self, min_confidence: float = 0.5) -> Column:
        """Classify ``text`` into a struct of ``lang_pred``, probability ``score`` and ``rejected``.

        A text is rejected unless its score exceeds ``min_confidence``, which filters out unknown
        scripts and texts with too little signal. Null texts and texts without letters get ``und``
        with score 0 and are always rejected. Ties go to the language whose name sorts first.
        """

        @F.arrow_udf("struct<lang_pred: string, score: double, rejected: boolean>")
        def language(texts: pa.Array) -> pa.Array:
            probabilities = self.probabilities(texts)
            predictions = np.array(self.languages)[probabilities.argmax(axis=1)]
            is_known = _has_letter(texts) & (predictions != UNDETERMINED)
            scores = np.where(is_known, probabilities.max(axis=1), 0)
            rejected = ~is_known | (scores <= min_confidence)
            fields = (
                pa.array(np.where(is_known, predictions, UNDETERMINED)),
                scores,
                rejected,
            )
            return pa.StructArray.from_arrays(
                fields, ["lang_pred", "score", "rejected"]
            )

        return language(clean_text())


def train_language_id(
    docs: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> LanguageModel:
    """Train a classifier on documents with a ``lang`` label and at least one letter in ``text``.

    See ``draw_training_sample`` for how null and duplicate ids are handled. If no document is
    usable, the model predicts ``und`` for every text.
    """
    labels = docs.select("doc_id", F.col("lang").cast("string").alias("label"))
    sample = draw_training_sample(docs, labels, settings.sample)
    params = fit_on_sample(
        sample, lambda texts, languages: _fit(texts, languages, settings)
    )
    if params:
        return LanguageModel(settings, **params)
    zero_weights = np.zeros((2**settings.hash_bits, 1), np.float32)
    return LanguageModel(settings, [UNDETERMINED], zero_weights, zero_weights[:1])


def drop_rejected(
    docs: DataFrame, model: LanguageModel, min_confidence: float = 0.5
) -> DataFrame:
    """Filter out the documents that ``model`` rejects, keeping all columns. Needs no shuffle."""
    return docs.filter(~model.identify(min_confidence)["rejected"])


def _has_letter(texts: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)


def _hash_subwords(
    words: pa.Array, settings: LanguageSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return subword feature columns, indexed by length and start character, and word offsets.

    Words are lowercased, and spaces represent word boundaries and runs of non-letter characters.
    """
    space = pa.scalar(" ", words.type)
    empty = pa.scalar("", words.type)
    prefixed = pc.binary_join_element_wise(empty, pc.utf8_lower(words), space)
    letters = pc.ascii_rtrim(
        pc.replace_substring_regex(prefixed, r"[^\pL\pM]+", " "), " "
    )
    offsets = counts_to_offsets(pc.utf8_length(letters).to_numpy())
    joined = pc.binary_join(to_lists(letters, np.array([0, len(words)])), empty)[
        0
    ].as_py()
    padded = joined + " " * settings.longest_subword
    code_points = np.frombuffer(padded.encode("utf-32-le"), "<u4")
    size = len(joined)
    remaining_chars = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(size)
    hashes, columns = np.zeros(size, np.uint64), []
    for shift in range(settings.longest_subword):
        next_chars = np.where(
            shift < remaining_chars, code_points[shift : shift + size], ord(" ")
        )
        hashes = (hashes + next_chars) * np.uint64(DEFAULT_BASE)
        columns.append(hashes_to_columns(hashes, settings.hash_bits))
    columns[0][code_points[:size] == ord(" ")] = _PADDING_COLUMN
    return np.array(columns), offsets


def _compute_logits(
    texts: pa.Array, subword_logits: np.ndarray, settings: LanguageSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's logits and the number of characters used to compute them.

    Averaging commutes with the linear layer, so subword logits are summed directly, once per
    distinct word.
    """
    logit_sums, char_counts = [], []
    for batch in slice_texts(texts, 2**23 // max(subword_logits.shape[1], 8)):
        words = split_words(batch)
        columns, offsets = _hash_subwords(words.vocabulary, settings)
        word_logits = row_sums(
            sum(subword_logits.take(row, axis=0) for row in columns), offsets
        )
        logit_sums.append(
            row_sums(word_logits.astype(float).take(words.codes, axis=0), words.offsets)
        )
        char_counts.append(row_sums(np.diff(offsets)[words.codes], words.offsets))
    char_counts = np.concatenate(char_counts)[:, None]
    return (
        np.concatenate(logit_sums)
        / np.maximum(char_counts * settings.longest_subword, 1),
        char_counts,
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _calibrated_softmax(
    logits: np.ndarray,
    char_counts: np.ndarray,
    logit_scale: float,
    length_smoothing: float,
) -> np.ndarray:
    return _softmax(
        logits * logit_scale * char_counts / (char_counts + length_smoothing)
    )


def _compute_subword_frequencies(
    texts: pa.Array, settings: LanguageSettings
) -> Features:
    words = split_words(texts)
    columns, offsets = _hash_subwords(words.vocabulary, settings)
    lengths = np.diff(offsets)[words.codes]
    rows = np.tile(
        np.repeat(offsets_to_row_indices(words.offsets), lengths), len(columns)
    )
    char_indices = concat_ranges(offsets[words.codes], lengths)
    counts = Features.count(rows, columns[:, char_indices].ravel(), len(texts))
    totals = np.repeat(row_sums(counts.values, counts.offsets), np.diff(counts.offsets))
    return counts._replace(values=counts.values / totals)


def _extract_excerpts(texts: pa.Array, max_words: int) -> pa.Array:
    """Return up to ``max_words`` words from the middle of each text."""
    words = split_words(texts)
    counts = np.minimum(np.diff(words.offsets), max_words)
    starts = (words.offsets[:-1] + words.offsets[1:] - counts) // 2
    excerpt_words = words.vocabulary.take(words.codes[concat_ranges(starts, counts)])
    return pc.binary_join(
        to_lists(excerpt_words, counts_to_offsets(counts)), pa.scalar(" ", texts.type)
    )


def _fit(texts: pa.Array, labels: np.ndarray, settings: LanguageSettings) -> dict:
    is_usable = _has_letter(texts)
    if not is_usable.any():
        return {}
    texts = texts.filter(is_usable)
    languages, first_indices, targets = np.unique(
        labels[is_usable], return_index=True, return_inverse=True
    )
    is_holdout = np.arange(len(texts)) % _CALIBRATION_STRIDE == 0
    is_holdout[first_indices] = False
    embeddings, softmax = _run_gradient_descent(
        texts.filter(~is_holdout), targets[~is_holdout], len(languages), settings
    )
    params = {
        "languages": languages.tolist(),
        "embeddings": embeddings,
        "softmax": softmax,
    }
    if is_holdout.any():
        params |= _calibrate(
            texts.filter(is_holdout),
            targets[is_holdout],
            embeddings @ softmax,
            settings,
        )
    return params


def _run_gradient_descent(
    texts: pa.Array,
    targets: np.ndarray,
    language_count: int,
    settings: LanguageSettings,
) -> tuple[np.ndarray, np.ndarray]:
    features = Features.stack(
        [
            _compute_subword_frequencies(batch, settings)
            for batch in slice_texts(texts, 2**18)
        ]
    )
    # Initialise embeddings to zero so that subwords unseen in training favour no language.
    embeddings = np.zeros((2**settings.hash_bits, settings.dimensions), np.float32)
    shape = settings.dimensions, language_count
    softmax = np.random.default_rng(0).normal(0, 1, shape).astype(np.float32)
    order = shuffle_example_indices(len(texts), settings.epochs, least_steps=2000)
    for example, decay in zip(
        order, np.linspace(1, 0, len(order), endpoint=False).tolist()
    ):
        columns, frequencies = features.row(example)
        active_embeddings = embeddings.take(columns, axis=0)
        mean_embedding = frequencies @ active_embeddings
        errors = _softmax(mean_embedding @ softmax)
        errors[targets[example]] -= 1
        # Cap the learning rate: short texts have high relative frequencies and would overshoot.
        learning_rate = (
            min(settings.rate, 0.2 / float(frequencies @ frequencies)) * decay
        )
        embeddings[columns] = active_embeddings - np.outer(
            frequencies, learning_rate * (softmax @ errors)
        )
        embeddings[_PADDING_COLUMN] = 0
        softmax -= 0.05 * decay * np.outer(mean_embedding, errors)
    return embeddings, softmax


def _calibrate(
    texts: pa.Array,
    targets: np.ndarray,
    subword_logits: np.ndarray,
    settings: LanguageSettings,
) -> dict:
    """Grid-search the calibration parameters that minimise log loss on held-out texts.

    Full texts are almost always classified correctly, so short excerpts supply the hard examples.
    """
    examples = pa.concat_arrays(
        [texts, *(_extract_excerpts(texts, max_words) for max_words in _EXCERPT_WORDS)]
    )
    logits, char_counts = _compute_logits(examples, subword_logits, settings)
    target_indices = np.arange(len(examples)), np.resize(targets, len(examples))

    def log_loss(params: tuple[float, float]) -> float:
        return -np.log(
            _calibrated_softmax(logits, char_counts, *params)[target_indices] + 1e-4
        ).mean()

    logit_scale, length_smoothing = min(
        product(_LOGIT_SCALE_GRID.tolist(), _LENGTH_SMOOTHING_GRID.tolist()),
        key=log_loss,
    )
    return {"sharpness": logit_scale, "doubt": length_smoothing}
