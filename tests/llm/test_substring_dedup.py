"""Tests for substring deduplication against brute-force and SQL reference implementations."""

import random
import re
from itertools import groupby

import pyarrow as pa
import pytest

from tests.comparing import assert_matches_sql
from tests.llm.corpora import (
    collect_by_id,
    documents,
    generate_words,
    add_null_and_duplicate_ids,
)
from tripmart.llm import jobs
from tripmart.llm.parcels import BatchedShuffle
from tripmart.llm.substring_dedup import (
    KEPT_WORDS_SQL,
    remove_repeated_spans,
    find_repeated_spans,
)


def brute_force_dedup(texts, width):
    seen, results = set(), {}
    for doc_id in sorted(texts):
        words = re.findall("[^\x20\x09-\x0d]+", texts[doc_id] or "")
        covered = set()
        for start in range(len(words) - width + 1):
            window = tuple(words[start : start + width])
            if window in seen:
                covered.update(range(start, start + width))
            seen.add(window)
        runs = (
            list(run)
            for is_removed, run in groupby(range(len(words)), covered.__contains__)
            if is_removed
        )
        deduped_text = " ".join(
            word for index, word in enumerate(words) if index not in covered
        )
        results[doc_id] = (
            len(words),
            len(covered),
            [(run[0], run[-1] + 1) for run in runs],
            deduped_text,
        )
    return results


def assert_matches_brute_force(spark, texts, width):
    result_df = remove_repeated_spans(
        documents(spark, add_null_and_duplicate_ids(texts)).repartition(3), width
    )
    assert collect_by_id(
        result_df, "n_words", "n_removed", "spans", "text"
    ) == brute_force_dedup(texts, width)


@pytest.mark.parametrize("width", [1, 6])
def test_removes_dense_repeats_with_small_vocabulary(spark, width):
    rng = random.Random(width)
    texts = {
        doc_id: "".join(
            rng.choices(["a ", "b\n", "é\t ", "a\u00a0b "], k=rng.randrange(60))
        )
        for doc_id in [-(2**63), 2**63 - 1, *rng.sample(range(10**12), 60)]
    }
    assert_matches_brute_force(spark, texts | {1: None, 2: "", 3: " \r\n"}, width)


def test_removes_repeated_spans_in_short_and_very_long_texts(spark):
    rng = random.Random(0)
    passage = generate_words(rng, 50)
    long_doc = generate_words(rng, 150_000)
    texts = {
        1: long_doc + passage + long_doc[70_000:70_030],
        2: passage[:19],
        3: generate_words(rng, 5)
        + passage[:20]
        + passage[30:]
        + ["apart"]
        + passage[5:25],
        4: ["same"] * 500,
        5: long_doc,
    } | {doc_id: generate_words(rng, 30) + passage for doc_id in range(10, 110)}
    assert_matches_brute_force(
        spark, {i: " ".join(words) for i, words in texts.items()}, 20
    )


def test_repeated_spans_exclude_first_occurrence(spark):
    docs = documents(spark, [(2, "x a b c y"), (1, "a b c"), (3, "c b a")])
    assert collect_by_id(find_repeated_spans(docs, 2), "spans") == {2: ([(1, 4)],)}


def test_span_shared_by_all_documents_does_not_skew_buckets(spark, monkeypatch):
    original_deliver = BatchedShuffle.deliver
    max_bucket_sizes = []

    def spy_deliver(shuffle, batches_df, *args):
        max_bucket_sizes.append(
            max(
                row[1]
                for row in batches_df.groupBy("destination").sum("count").collect()
            )
        )
        return original_deliver(shuffle, batches_df, *args)

    monkeypatch.setattr(BatchedShuffle, "deliver", spy_deliver)
    docs = documents(spark, [(doc_id, "all rights reserved") for doc_id in range(4000)])
    assert find_repeated_spans(docs, 3).count() == 3999
    assert len(max_bucket_sizes) == 2 and max(max_bucket_sizes) < 600


@pytest.mark.parametrize("max_destinations", [3, 100])
def test_batched_shuffle_colocates_keys_in_one_or_two_stages(spark, max_destinations):
    shuffle = BatchedShuffle(11, ("key", "value"), max_destinations)

    def pack_batches(batches):
        for values in (batch["id"].to_numpy() for batch in batches):
            yield from shuffle.pack(
                values % 500, {"key": values % 500, "value": values}
            )

    def collect_bucket(records):
        yield pa.record_batch(
            {name: [values.tolist()] for name, values in records.items()}
        )

    batches_df = spark.range(-5000, 5000, numPartitions=4).mapInArrow(
        pack_batches, shuffle.schema
    )
    buckets = shuffle.deliver(
        batches_df, collect_bucket, "key array<long>, value array<long>"
    ).collect()
    assert len(buckets) == 11 and sum(len(set(keys)) for keys, _ in buckets) == 500
    actual_pairs = sorted(
        pair for keys, values in buckets for pair in zip(values, keys)
    )
    assert actual_pairs == [(value, value % 500) for value in range(-5000, 5000)]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(documents(spark, [])).collect() == []


def test_job_matches_reference_sql(spark, medium_dir):
    assert_matches_sql(
        jobs.repeated_passages(spark, medium_dir), medium_dir, KEPT_WORDS_SQL
    )
