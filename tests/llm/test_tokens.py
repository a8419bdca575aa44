"""Tests for encoding, token files and sequence packing against the reference tokenizer."""

import os
import random
import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import (
    collect_by_id,
    documents,
    generate_words,
    add_null_and_duplicate_ids,
)
from tripmart.llm import jobs, packing, tokens
from tripmart.llm.packing import (
    assemble_sequences,
    difference,
    fill_windows,
    pack_documents,
)
from tripmart.llm.token_files import open_shard, read_token_files, write_token_files
from tripmart.llm.tokens import Encoder, Vocabulary

VOCABULARY = Vocabulary.load()
TOKENIZER = Tokenizer.from_str(VOCABULARY.definition)
ENCODER = Encoder(VOCABULARY, 7)
FRAGMENTS = [*" \n\r\t.,'!#1s\xad\x7fé×語\u00a0\u2003\u0085\x1c\0😀"]
FRAGMENTS += ["  ", "the", "'re", "<|endoftext|>"]


def generate_texts():
    rng = random.Random(0)
    texts = {
        i: " ".join(generate_words(rng, rng.randrange(300)))
        for i in range(600, -300, -3)
    }
    return texts | {
        1: None,
        2: "",
        4: " ".join(generate_words(rng, 60_000)),
        5: "é" * 5000,
        7: texts[3],
    }


def encode_reference(text, end_id, tokenizer=TOKENIZER):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]


def as_bytes(ids):
    return np.array(ids, "<u4").tobytes()


def encode_texts(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts))
    return [row.tolist() for row in np.split(ids, offsets[1:-1])]


@settings(max_examples=500, deadline=None, derandomize=True)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_per_word_encoding_matches_full_text_encoding(texts):
    assert encode_texts(ENCODER, texts) == [encode_reference(text, 7) for text in texts]


def test_full_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "_CACHE_BYTES", 3000)
    encoder = Encoder(VOCABULARY, 1)
    rng = random.Random(0)
    for text in (" ".join(generate_words(rng, 50)) for _ in range(20)):
        assert encode_texts(encoder, [text]) == [encode_reference(text, 1)]


def test_non_word_wise_tokenizer_falls_back_to_full_text_encoding():
    vocabulary = Vocabulary.load(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    texts = ["Two  Words.", "", " ", "a\nb"]
    assert not vocabulary.is_word_wise
    assert encode_texts(Encoder(vocabulary, 3), texts) == [
        encode_reference(text, 3, tokenizer) for text in texts
    ]


@pytest.mark.parametrize(("end_id", "id_type"), [(2, "<u2"), (70_000, "<u4")])
def test_token_files_round_trip(spark, tmp_path, end_id, id_type):
    texts = generate_texts()
    output_dir = str(tmp_path / "token files")
    docs = documents(spark, add_null_and_duplicate_ids(texts))
    manifest = sorted(
        write_token_files(docs, output_dir, VOCABULARY, end_id, 50_000).collect()
    )
    with pytest.raises(FileExistsError):
        write_token_files(
            documents(spark, [(1, "another corpus")]), output_dir, VOCABULARY, end_id
        )
    expected = {
        doc_id: encode_reference(texts[doc_id], end_id) for doc_id in sorted(texts)
    }
    start_offsets = accumulate(map(len, expected.values()), initial=0)
    assert collect_by_id(
        read_token_files(spark, output_dir), "start", "n_tokens", "ids"
    ) == {
        doc_id: (start, len(ids), as_bytes(ids))
        for (doc_id, ids), start in zip(expected.items(), start_offsets)
    }

    shards = [
        np.memmap(f"{output_dir}/shard-{row.shard:06d}.tokens", id_type, "r")
        for row in manifest
    ]
    assert len(shards) > 5
    assert np.concatenate(shards).tolist() == [
        token for ids in expected.values() for token in ids
    ]
    assert open_shard(output_dir, manifest[0].shard, id_type)[0][0] == min(texts)


def test_empty_input_produces_no_tokens(spark, tmp_path):
    assert (
        write_token_files(documents(spark, []), str(tmp_path), VOCABULARY, 2).collect()
        == []
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []
    pieces_df = pack_documents(documents(spark, []), VOCABULARY, 1)
    assert assemble_sequences(pieces_df, 0).collect() == []


def test_token_job_reports_checksums_of_written_tokens(spark, small_dir):
    texts = dict(jobs.read_table(spark, small_dir).select("doc_id", "text").collect())
    expected = {
        doc_id: (zlib.crc32(as_bytes(encode_reference(text, 2))),)
        for doc_id, text in texts.items()
    }
    assert collect_by_id(jobs.token_corpus(spark, small_dir), "ids_crc32") == expected


def test_differencing_balances_window_loads():
    # Greedily assigning the longest piece to the least-loaded window would give 13 and 17.
    assert [load for load, _ in difference([8, 7, 6, 5, 4], 2)] == [14, 16]
    assert [load for load, _ in difference([8, 7, 6, 5, 4], 3)] == [8, 11, 11]
    assert [load for load, _ in fill_windows([8, 7, 6, 5, 4], 15)] == [8, 11, 11]


@given(st.lists(st.integers(1, 30), max_size=80))
def test_fill_windows_assigns_each_piece_once_within_capacity(lengths):
    windows = fill_windows(lengths, 30)
    assert sorted(piece for _, pieces in windows for piece in pieces) == list(
        range(len(lengths))
    )
    assert all(
        load == sum(lengths[piece] for piece in pieces) <= 30
        for load, pieces in windows
    )


def test_pieces_and_sequences_contain_every_token_exactly_once(spark, monkeypatch):
    monkeypatch.setattr(packing, "_POOL_DOCUMENTS", 100)
    texts = generate_texts()
    pieces_df = pack_documents(
        documents(spark, add_null_and_duplicate_ids(texts)), VOCABULARY, 1, capacity=512
    )
    rows = pieces_df.collect()
    rebuilt_docs = defaultdict(bytes)
    sequences = defaultdict(bytes)
    for piece in sorted(rows, key=lambda piece: piece.start):
        assert (4 * piece.start, 4 * piece.length) == (
            len(rebuilt_docs[piece.doc_id]),
            len(piece.ids),
        )
        rebuilt_docs[piece.doc_id] += piece.ids
    assert rebuilt_docs == {
        doc_id: as_bytes(encode_reference(text, 1)) for doc_id, text in texts.items()
    }
    for piece in sorted(rows, key=lambda piece: piece.offset):
        assert 4 * piece.offset == len(sequences[piece.sequence_id])
        assert 4 * piece.doc_tokens == len(rebuilt_docs[piece.doc_id])
        sequences[piece.sequence_id] += piece.ids

    assert collect_by_id(assemble_sequences(pieces_df, 9, capacity=512), "ids") == {
        sequence_id: (ids + as_bytes([9] * (512 - len(ids) // 4)),)
        for sequence_id, ids in sequences.items()
    }
    assert max(map(len, sequences.values())) == 4 * 512
    repartitioned_df = documents(spark, texts.items()).repartition(5)
    assert sorted(
        pack_documents(repartitioned_df, VOCABULARY, 1, capacity=512).collect()
    ) == sorted(rows)


def test_documents_within_capacity_are_split_only_to_reduce_padding(spark):
    docs = documents(spark, [(doc_id, "a b c d") for doc_id in range(8)])
    unsplit, split = (
        pack_documents(docs, VOCABULARY, 1, 8, padding).collect() for padding in (1, 0)
    )
    assert [piece.length for piece in unsplit] == [5] * 8
    assert len({piece.sequence_id for piece in split}) == 5


def test_power_of_two_length_sequence_is_not_padded(spark):
    pieces_df = pack_documents(documents(spark, [(1, "a b c")]), VOCABULARY, 1)
    assert assemble_sequences(pieces_df, 0).first().ids == as_bytes(
        encode_reference("a b c", 1)
    )


def test_packing_job_keeps_padding_below_one_percent(spark, medium_dir):
    sequence_lengths = (
        jobs.packed_pieces(spark, medium_dir)
        .toPandas()
        .groupby("sequence_id")["length"]
        .sum()
    )
    assert sequence_lengths.max() <= 2048 and sequence_lengths.mean() > 0.99 * 2048
