"""Per-stage and end-to-end tests for the corpus pipeline."""

import random

import pytest

import corpus_pipeline
from tests.llm.corpora import documents, generate_words
from tripmart.llm import jobs
from tripmart.scratch import materialize

COLUMNS = "text", "lang", "source"


def ids_after_each_stage(spark, docs):
    ids_by_stage, dtypes = [], docs.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == dtypes
        docs = materialize(stage(spark, docs, "unused"))
        ids_by_stage.append({row.doc_id for row in docs.select("doc_id").collect()})
    return ids_by_stage


def test_each_stage_drops_expected_documents(spark):
    rng = random.Random(0)

    def generate_row(doc_id, source, word_count=80):
        lang, letters = [("aa", "aeiostnrl"), ("bb", "uäökzg")][doc_id % 2]
        return doc_id, " ".join(generate_words(rng, word_count, letters)), lang, source

    clean = [
        generate_row(doc_id, "big" if doc_id >= 20 else "small")
        for doc_id in range(200)
    ]
    clean += [generate_row(200, None), generate_row(201, "small", 40_000)]
    unknown_lang = [
        (300, None, None, None),
        (301, "", "aa", "big"),
        (302, "12 34", None, "small"),
    ]
    duplicate = (400, clean[0][1].replace(" ", "\n"), None, "big")
    near_duplicate = (500, clean[1][1] + " zug", "bb", "small")
    rows = [
        *clean,
        *unknown_lang,
        duplicate,
        near_duplicate,
        clean[2],
        (None, *clean[3][1:]),
    ]

    docs = documents(spark, rows, *COLUMNS)
    known_lang, exact_deduped, near_deduped, mixed, packed = ids_after_each_stage(
        spark, docs
    )
    assert known_lang == {*range(202), 400, 500, None}
    assert exact_deduped == {*range(202), 500}
    assert near_deduped == set(range(202))
    # The weights are 111:21:1, so the big source gets five extra slots before the exhausted
    # small source is due again.
    assert {*range(20), 200, 201} < mixed and len(mixed) == 111 + 21 + 1 + 5
    assert packed == mixed


def test_all_stages_handle_empty_input(spark):
    assert ids_after_each_stage(spark, documents(spark, [], *COLUMNS)) == [set()] * 5


def test_run_packs_most_documents_without_duplicates(spark, small_dir):
    texts = dict(jobs.read_table(spark, small_dir).select("doc_id", "text").collect())
    packed_ids = {row.doc_id for row in corpus_pipeline.run(spark, small_dir).collect()}
    assert (
        len({texts[doc_id] for doc_id in packed_ids})
        == len(packed_ids)
        > 0.85 * len(texts)
    )


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("exact_dedup", [1, 3, 4]),
        ("jaccard_join", [1, 4]),
        ("mixing", [1, 2, 3, 4]),
        ("packing", [1, 2, 3, 4]),
    ],
)
def test_stage_handles_dirty_rows_without_upstream_cleaning(spark, name, expected):
    rows = [
        (1, None),
        (2, ""),
        (3, " "),
        (4, "a word"),
        (4, "a word"),
        (None, "nameless"),
    ]
    docs = documents(spark, [(*row, None, None) for row in rows], *COLUMNS)
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs, "unused")
    assert sorted(row.doc_id for row in result_df.collect()) == expected
