"""Task-local word tokenization and hashing of words and n-grams."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tripmart.llm.arrays import counts_to_offsets, concat_ranges

# The 64-bit golden ratio constant, and the SplitMix64 (shift, multiplier) pairs.
DEFAULT_BASE = 0x9E3779B97F4A7C15
_SPLITMIX64_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB))


class Words(NamedTuple):
    """Dictionary-encoded words for a batch of texts; ``codes`` index into ``vocabulary``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return the 64-bit hash of each word."""
        return hash_strings(self.vocabulary)[self.codes]

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start indices of all ``width``-word n-grams and per-text offsets into them."""
        counts = np.maximum(np.diff(self.offsets) - width + 1, 0)
        return concat_ranges(self.offsets[:-1], counts), counts_to_offsets(counts)


def split_words(texts: pa.Array) -> Words:
    """Tokenize texts on ASCII whitespace (space, and tab through carriage return)."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    offsets = counts_to_offsets(is_word)[
        counts_to_offsets(token_lists.value_lengths().to_numpy())
    ]
    encoded = tokens.dictionary_encode()
    return Words(encoded.dictionary, encoded.indices.to_numpy()[is_word], offsets)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the 64-bit XXH3 hash of each string."""
    byte_strings = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(strings)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each output bit depends on all input bits."""
    for shift, multiplier in _SPLITMIX64_STEPS:
        values = (values ^ (values >> np.uint64(shift))) * np.uint64(multiplier)
    return values ^ (values >> np.uint64(31))


class RollingHash:
    """Rabin-Karp polynomial hash over windows of 64-bit values, with an odd base, modulo 2**64.

    Uses prefix sums, so hashing a window of any length takes one subtraction and one multiplication.
    """

    def __init__(self, values: np.ndarray, base: int = DEFAULT_BASE) -> None:
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _powers(base, len(values)), out=self._sums[1:])
        self._shifts_back = _powers(pow(base, -1, 2**64), len(values) + 1)

    def of(self, starts: np.ndarray, widths: np.ndarray | int) -> np.ndarray:
        """Return the hashes of the windows with the given start indices and widths."""
        return (self._sums[starts + widths] - self._sums[starts]) * self._shifts_back[
            starts
        ]


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
