"""Tests for Pfair source mixing against a reference scheduler that uses exact fractions."""

import math
from collections import Counter
from fractions import Fraction

import pytest

from tests.comparing import get_physical_plan
from tests.llm.corpora import collect_by_id, documents, add_null_and_duplicate_ids
from tripmart.llm import jobs
from tripmart.llm.mixing import (
    OTHER_SOURCES,
    mix_sources,
    mix_documents,
    compute_tempered_weights,
)


def sources(sizes):
    return dict(enumerate(Counter(sizes).elements()))


def create_corpus(spark, sizes):
    return documents(spark, sources(sizes).items(), "source")


def earliest_deadline_first(weights, block_counts):
    shares = {
        name: Fraction(weight, sum(weights.values()))
        for name, weight in weights.items()
    }
    order, scheduled = [], Counter()
    while True:
        released = [
            name
            for name in sorted(shares)
            if scheduled[name] // shares[name] <= len(order)
        ]
        next_source = min(
            released, key=lambda name: math.ceil((scheduled[name] + 1) / shares[name])
        )
        if scheduled[next_source] == block_counts[next_source]:
            return order
        scheduled[next_source] += 1
        order.append(next_source)
        assert all(
            abs(scheduled[name] - share * len(order)) < 1
            for name, share in shares.items()
        )


@pytest.mark.parametrize(
    ("weights", "block_size"),
    [
        # Sorting by deadline alone would schedule the large source far ahead of its share.
        ({"big": 12} | dict.fromkeys("abcdefghijk", 1), 1),
        ({"big": 50, "a": 30, "b": 15, "c": 10}, 3),
        # The schedule period exceeds the mix length, and low-weight sources have long waits.
        (
            {
                "big": 100_003,
                "a": 9_001,
                "b": 7_919,
                "c": 401,
                "d": 97,
                "e": 89,
                "f": 1,
            },
            1,
        ),
        ({"big": 10**18 + 1, "a": 10**17, "b": 10**15 + 7}, 1),
    ],
)
def test_every_prefix_is_within_one_block_of_target_weights(spark, weights, block_size):
    sizes = dict.fromkeys(weights, 100) | {"big": 1000}
    rows = mix_sources(create_corpus(spark, sizes), weights, block_size).collect()
    mixed = sorted((row for row in rows if row.selected), key=lambda row: row.position)
    order = earliest_deadline_first(
        weights, {name: n // block_size for name, n in sizes.items()}
    )
    assert len(rows) == sum(sizes.values())
    assert [row.position for row in mixed] == list(range(len(order) * block_size))
    assert [row.source for row in mixed] == [
        name for name in order for _ in range(block_size)
    ]
    assert all(row.release <= row.slot < row.deadline for row in mixed)


def test_handles_null_unlisted_missing_and_zero_weight_sources(spark):
    rows = add_null_and_duplicate_ids(
        sources({"a": 10, None: 3, "unlisted": 1, "muted": 5})
    )
    weights = {"a": 2, OTHER_SOURCES: 1, "muted": 0, "absent": 7}
    result = collect_by_id(
        mix_sources(documents(spark, rows, "source"), weights), "source", "selected"
    )
    assert len(result) == 19
    selected_counts = Counter(
        name for name, is_selected in result.values() if is_selected
    )
    assert selected_counts == {"a": 9, None: 3, "unlisted": 1}


def test_mix_documents_preserves_schema_and_mix_order(spark):
    docs = create_corpus(spark, {"a": 40, "b": 10})
    weights = {"a": 1, "b": 1}
    mixed_df = mix_documents(docs.repartition(7), weights, seed=3)
    expected_df = (
        mix_sources(docs, weights, seed=3).filter("selected").orderBy("position")
    )
    assert mixed_df.dtypes == docs.dtypes
    assert [row.doc_id for row in mixed_df.collect()] == [
        row.doc_id for row in expected_df.collect()
    ]


def test_tempered_weights_downweight_large_sources_and_keep_rare_sources_separate(
    spark,
):
    docs = create_corpus(spark, {"big": 1600, "a": 200, "b": 198, "rare": 1, None: 1})
    weights = dict(compute_tempered_weights(docs).collect())
    assert weights == {"big": 800, "a": 200, "b": 198, "rare": 1, OTHER_SOURCES: 1}


def test_tempered_weights_count_only_schedulable_blocks(spark):
    docs = documents(
        spark, add_null_and_duplicate_ids(sources({"a": 1, "b": 5, "c": 4})), "source"
    )
    assert dict(compute_tempered_weights(docs).collect()) == {"a": 1, "b": 5, "c": 4}
    assert dict(compute_tempered_weights(docs, block_size=2).collect()) == {
        "b": 2,
        "c": 2,
    }


@pytest.mark.parametrize(
    "sizes",
    [
        {f"s{n}": 4 for n in range(500)},
        {f"s{n}": 1 + 900 // (n + 1) for n in range(600)} | {None: 3},
    ],
)
def test_many_sources_stay_within_one_block_of_target_weights(spark, sizes):
    docs = create_corpus(spark, sizes)
    rows = (
        mix_sources(docs, compute_tempered_weights(docs))
        .filter("selected")
        .orderBy("slot")
        .collect()
    )
    mean_size = sum(sizes.values()) / len(sizes)
    quotas = {
        name: min(n, math.ceil(math.sqrt(mean_size * n))) for name, n in sizes.items()
    }
    assert len(rows) >= (total := sum(quotas.values()))
    scheduled = Counter()
    for slot, row in enumerate(rows):
        weight = Fraction(quotas[row.source], total)
        assert (row.slot, row.block, row.weight) == (
            slot,
            scheduled[row.source],
            float(weight),
        )
        assert row.block // weight == row.release <= slot
        assert slot < row.deadline == math.ceil((row.block + 1) / weight)
        scheduled[row.source] += 1


def test_rare_source_in_large_corpus_is_fully_selected(spark):
    sizes = {f"common{n}": 4990 + n for n in range(20)} | {"rare": 20}
    docs = create_corpus(spark, sizes)
    mixed_df = (
        mix_sources(docs, compute_tempered_weights(docs))
        .filter("selected")
        .orderBy("position")
    )
    order = [row.source for row in mixed_df.select("source").collect()]
    assert Counter(order)["rare"] == 20
    mean_size = sum(sizes.values()) / len(sizes)
    quotas = {
        name: min(n, math.ceil(math.sqrt(mean_size * n))) for name, n in sizes.items()
    }
    assert len(order) >= (total := sum(quotas.values()))
    scheduled = Counter()
    for slot, name in enumerate(order):
        assert scheduled[name] * total < (slot + 1) * quotas[name]
        scheduled[name] += 1
        assert scheduled[name] * total > slot * quotas[name]


def test_empty_corpus_or_weights_select_nothing(spark):
    assert (
        mix_sources(
            create_corpus(spark, {}), compute_tempered_weights(create_corpus(spark, {}))
        ).collect()
        == []
    )
    assert collect_by_id(
        mix_sources(create_corpus(spark, {"a": 1}), {}), "selected", "slot"
    ) == {0: (False, None)}


def test_rejects_fractional_weights(spark):
    with pytest.raises(ValueError, match="whole numbers"):
        mix_sources(create_corpus(spark, {"a": 1}), {"a": 0.5})


@pytest.mark.parametrize("rows", ["('a', 0.5)", "('a', -1)", "('a', 1), ('a', 2)"])
def test_rejects_invalid_weights_dataframe(spark, rows):
    weights_df = spark.sql(f"VALUES {rows} AS weights(source, weight)")
    with pytest.raises(ValueError, match="whole numbers"):
        mix_sources(create_corpus(spark, {"a": 1}), weights_df)


def test_job_covers_every_document_without_python_operators(spark, small_dir):
    result_df = jobs.source_mix(spark, small_dir)
    assert len(collect_by_id(result_df)) == jobs.read_table(spark, small_dir).count()
    assert not any(
        node in get_physical_plan(result_df) for node in ("Python", "Arrow", "RDD")
    )
