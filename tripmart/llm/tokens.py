"""Encode texts as token ids using the ``tokenizers`` library."""

import json
import os
import re
import string
from dataclasses import dataclass, field
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tripmart.llm.arrays import from_binary, counts_to_offsets, split_by_size, to_binary

# DataFrames store token ids as binary values of packed little-endian uint32.
ID_TYPE = "<u4"
DEFAULT_TOKENIZER = "byte_bpe_50k.json"
# Use larger slices than usual because each slice is compared against the entire cache.
ENCODER_SLICE_BYTES = 2**22

_CACHE_BYTES = 2**23
_BYTES_PER_CALL = 2**13
# An optional space followed by Latin letters, which the byte-level pre-tokenizer never splits.
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏ]+$"
# Punctuation that is never part of the preceding word or of a special token.
_PUNCTUATION = "!#$%&*,.:;?"
# UTF-8 lead bytes of non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)

_BYTES = np.arange(0x100)
_IS_NON_SPACE_START = (_BYTES > ord(" ")) & ~np.isin(_BYTES, _UNICODE_SPACE_LEAD_BYTES)
_IS_ASCII_GRAPHIC = (_BYTES > ord(" ")) & (_BYTES < 0x7F)
_IS_ASCII_LETTER = np.isin(_BYTES, list(string.ascii_letters.encode()))
_IS_PUNCTUATION = np.isin(_BYTES, list(_PUNCTUATION.encode()))
# Byte-level vocabularies map visible Latin-1 characters to themselves and all other bytes to
# code points starting at U+0100.
_IS_PRINTABLE = _IS_ASCII_GRAPHIC | ((_BYTES > 0xA0) & (_BYTES != 0xAD))
_BYTE_TO_UNICODE = np.where(
    _IS_PRINTABLE, _BYTES, 0xFF + np.cumsum(~_IS_PRINTABLE)
).astype("<u2")


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition, serialized with tasks so that executors need no local copy."""

    definition: str = field(repr=False)
    size: int
    is_word_wise: bool

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Load a ``tokenizer.json``, defaulting to the byte-level one in ``$TOKENIZER_DIR``."""
        tokenizer_path = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        )
        definition = tokenizer_path.read_text(encoding="utf-8")
        size = max(Tokenizer.from_str(definition).get_vocab().values()) + 1
        return cls(definition, size, _is_word_wise(json.loads(definition)))

    def narrowest_type(self, end_id: int) -> str:
        """Return the smallest dtype, uint16 or uint32, that fits every token id and ``end_id``."""
        if not 0 <= end_id < 2**32:
            raise ValueError(
                f"The end id must be an unsigned 32-bit integer, not {end_id}."
            )
        return "<u2" if max(self.size - 1, end_id) < 2**16 else ID_TYPE


def _is_word_wise(config: dict) -> bool:
    """Check whether words split by :func:`_find_word_boundaries` encode the same in any context."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and config["normalizer"] is None
        and not config["model"].get("dropout")
        and all(
            re.fullmatch(rf"<[^\s{_PUNCTUATION}]*>", token["content"])
            and not (token["lstrip"] or token["rstrip"])
            for token in config["added_tokens"]
        )
    )


class Encoder:
    """Per-task text encoder that appends ``end_id`` to each text.

    Most words in a corpus are repeats. If the tokenizer supports it, words are looked up in a
    bounded cache and only cache misses are tokenized, which is several times faster. In both cases
    the ids match ``Tokenizer.encode(text, add_special_tokens=False)``.
    """

    def __init__(self, vocabulary: Vocabulary, end_id: int) -> None:
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # Disable the built-in cache: it outlives the model and would leak megabytes per task.
        if resize_cache := getattr(self._tokenizer.model, "_resize_cache", None):
            resize_cache(0)
        self._is_word_wise = vocabulary.is_word_wise
        self._end_id = end_id
        self._type = vocabulary.narrowest_type(end_id)
        self._known_words = self._known_ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids in the narrowest dtype, and the per-text offsets."""
        if self._is_word_wise:
            ids, offsets = self._encode_by_word(texts)
        else:
            ids, offsets = from_binary(
                pa.concat_arrays(self._encode_any(texts)), self._type
            )
        return np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        content, text_offsets = from_binary(texts)
        boundaries = _find_word_boundaries(content, text_offsets)
        # Dictionary codes are assigned in order of appearance, so cached words keep their indices.
        num_cached = len(self._known_words)
        words = pa.concat_arrays(
            [self._known_words, to_binary(content, boundaries)]
        ).dictionary_encode()
        new_ids = self._encode_words(words.dictionary[num_cached:].cast(pa.string()))
        word_ids = pa.concat_arrays([self._known_ids, new_ids])
        if words.dictionary.nbytes + word_ids.nbytes <= _CACHE_BYTES:
            self._known_words, self._known_ids = words.dictionary, word_ids
        ids, word_offsets = from_binary(
            word_ids.take(words.indices[num_cached:]), self._type
        )
        return ids, word_offsets[np.searchsorted(boundaries, text_offsets)]

    def _encode_words(self, words: pa.Array) -> pa.Array:
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        parts = [self._encode_plain(words.filter(is_plain))]
        parts += self._encode_any(words.filter(~is_plain))
        indices = (
            np.where(is_plain, is_plain.cumsum(), is_plain.sum() + (~is_plain).cumsum())
            - 1
        )
        return pa.chunked_array(parts, pa.binary()).combine_chunks().take(indices)

    def _encode_plain(self, words: pa.Array) -> pa.Array:
        """Encode words that need no pre-tokenization by calling the tokenizer's model directly."""
        content, offsets = from_binary(words)
        mapped_text = _BYTE_TO_UNICODE[content].tobytes().decode("utf-16-le")
        bounds = offsets.tolist()
        tokenize = self._tokenizer.model.tokenize
        ids = []
        word_offsets = [0]
        for start, stop in zip(bounds, bounds[1:]):
            for token in tokenize(mapped_text[start:stop]):
                ids.append(token.id)
            word_offsets.append(len(ids))
        return to_binary(np.array(ids, self._type), np.array(word_offsets))

    def _encode_any(self, texts: pa.Array) -> list[pa.Array]:
        parts = []
        for chunk in split_by_size(pc.binary_length(texts).to_numpy(), _BYTES_PER_CALL):
            batch = texts[chunk].to_pylist()
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            counts = np.bincount(
                np.array(encoding.word_ids, np.int64), minlength=len(batch)
            )
            parts.append(
                to_binary(np.array(encoding.ids, self._type), counts_to_offsets(counts))
            )
        return parts


def _find_word_boundaries(content: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the offsets of text boundaries and of guaranteed byte-level pre-tokenizer splits.

    Splits occur before the last space preceding a word, between an ASCII letter and punctuation,
    and on both sides of an isolated newline.
    """
    interior = content[1:-1]
    spaces, punctuation, newlines = (
        np.flatnonzero(mask) + 1
        for mask in (
            interior == ord(" "),
            _IS_PUNCTUATION[interior],
            interior == ord("\n"),
        )
    )
    newlines = newlines[
        _IS_ASCII_GRAPHIC[content[newlines - 1]]
        & _IS_NON_SPACE_START[content[newlines + 1]]
    ]
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[spaces] = _IS_NON_SPACE_START[content[spaces + 1]]
    is_boundary[punctuation] = _IS_ASCII_LETTER[content[punctuation - 1]]
    is_boundary[newlines] = is_boundary[newlines + 1] = is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
