"""Tests for exact deduplication against Python and SQL reference implementations."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_matches_sql
from tests.llm.corpora import (
    collect_by_id,
    documents,
    generate_words,
    add_null_and_duplicate_ids,
)
from tripmart.llm import exact_dedup, jobs
from tripmart.llm.exact_dedup import (
    find_chunk_boundaries,
    drop_exact_duplicates,
    find_exact_duplicates,
)

LONG_TEXT = " ".join(generate_words(random.Random(1), 500_000))
FIRST = LONG_TEXT[:40_000]
SECOND = LONG_TEXT[40_000:80_000]
TEXTS = dict(
    enumerate(
        [
            *(
                "a b",
                "a \t\r\n\x0b\x0c b",
                "a\nb",
                " a b",
                "a b ",
                "A b",
                "a\u00a0b",
                "a\x1cb",
            ),
            *(None, "", " ", "\n\n", "é 語", "é\t語", "x" * 50_000, "x" * 50_001),
            *(
                LONG_TEXT,
                LONG_TEXT.replace(" ", "\n "),
                LONG_TEXT[:-1] + "!",
                FIRST + SECOND,
                SECOND + FIRST,
            ),
            *["one of many copies"] * 40,
        ],
        start=-3,
    )
)


def compute_expected_groups(texts):
    normalised = {
        i: re.sub("[\x20\x09-\x0d]+", " ", text or "") for i, text in texts.items()
    }
    groups = {
        i: [j for j in normalised if normalised[j] == normalised[i]] for i in normalised
    }
    return {
        i: (
            min(ids),
            len(ids),
            i == min(ids),
            hashlib.sha256(normalised[i].encode()).hexdigest(),
        )
        for i, ids in groups.items()
    }


@pytest.mark.parametrize("fingerprint_bits", [64, 2])
def test_groups_are_exact_even_if_fingerprints_collide(spark, fingerprint_bits):
    result = find_exact_duplicates(
        documents(spark, add_null_and_duplicate_ids(TEXTS)), fingerprint_bits
    )
    assert collect_by_id(
        result, "keep_id", "group_size", "kept", "text_sha256"
    ) == compute_expected_groups(TEXTS)


def test_deduplication_keeps_one_full_row_per_text(spark):
    docs = documents(
        spark, add_null_and_duplicate_ids({5: "a  b", 2: "c", 7: "a b", 8: None, 9: ""})
    )
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    expected = {5: ("a  b", "extra"), 2: ("c", "extra"), 8: (None, "extra")}
    assert collect_by_id(deduplicated_df, "text", "kept") == expected


def test_invalid_utf8_is_replaced(spark):
    # The invalid byte sequence is synthetic test data.
    docs = spark.range(2).select(
        F.col("id").alias("doc_id"), F.expr("string(X'61FF') AS text")
    )
    digest = hashlib.sha256("a\ufffd".encode()).hexdigest()
    groups = collect_by_id(find_exact_duplicates(docs), "keep_id", "text_sha256")
    assert groups == {0: (0, digest), 1: (0, digest)}


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(documents(spark, [])).collect() == []


def test_insertion_changes_only_adjacent_chunks():
    def split_into_chunks(text):
        ends, _ = find_chunk_boundaries(
            np.frombuffer(text.encode(), np.uint8), np.array([0, len(text)])
        )
        return [text[start:stop] for start, stop in zip([0, *ends], ends)]

    before = split_into_chunks(FIRST + SECOND)
    after = split_into_chunks(FIRST + "inserted" + SECOND)
    assert "".join(before) == FIRST + SECOND
    assert len(before) > 20 and len(set(after) - set(before)) <= 2
    assert (
        max(map(len, split_into_chunks("x" * 100_000))) <= exact_dedup.MAX_CHUNK_BYTES
    )


def test_job_matches_reference_sql(spark, medium_dir):
    result = jobs.exact_copies(spark, medium_dir)
    assert_matches_sql(result, medium_dir, exact_dedup.EXACT_DUPLICATES_SQL)
