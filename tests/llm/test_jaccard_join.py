"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    collect_by_id,
    brute_force_components,
    documents,
    generate_words,
    add_null_and_duplicate_ids,
)
from tripmart.llm import jaccard_join, jobs
from tripmart.llm.arrays import to_matrix
from tripmart.llm.jaccard_join import (
    JaccardSettings,
    drop_near_duplicates,
    cluster_by_jaccard,
)


def brute_force_clusters(texts):
    def hash_shingles(text):
        words = re.findall("[^\x20\x09-\x0d]+", text or "")
        return {
            hash(tuple(words[start : start + 5]))
            for start in range(max(len(words) - 4, 1))
        }

    def is_similar(left, right):
        if 5 * min(len(left), len(right)) < 4 * max(len(left), len(right)):
            return False
        return 9 * len(left & right) >= 4 * (len(left) + len(right))

    shingle_sets = {doc_id: hash_shingles(text) for doc_id, text in texts.items()}
    edges = (
        pair
        for pair in combinations(shingle_sets, 2)
        if is_similar(*map(shingle_sets.get, pair))
    )
    return brute_force_components(shingle_sets, edges)


def apply_random_edits(rng, words, num_edits):
    edited = list(words)
    for index in rng.sample(range(len(words)), num_edits):
        edited[index] = f"edit{rng.randrange(10**6)}"
    return edited


def test_clusters_chains_and_edge_cases_match_brute_force_across_tiles(
    spark, monkeypatch, set_conf
):
    monkeypatch.setattr(jaccard_join, "_BLOCK_SHINGLES", 20 * jaccard_join._MIN_WEIGHT)
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", "17")
    rng = random.Random(0)
    base_words = generate_words(rng, 150)
    chain_words = generate_words(rng, 600)
    long_doc = generate_words(rng, 100_000)
    rows = [
        *(apply_random_edits(rng, base_words, rng.randrange(5)) for _ in range(150)),
        *(chain_words[start : start + 104] for start in range(0, 400, 10)),
        *(
            long_doc,
            apply_random_edits(rng, long_doc, 100),
            long_doc[:50_000] + generate_words(rng, 50_000),
        ),
        *(generate_words(rng, rng.randrange(1, 40)) for _ in range(50)),
        *(
            ["too", "short"],
            ["too", "short"],
            ["short", "too"],
            ["same"] * 9,
            ["same"] * 90,
        ),
    ]
    rng.shuffle(rows)
    texts = {doc_id: rng.choice(" \n").join(words) for doc_id, words in enumerate(rows)}
    texts |= {-1: None, -2: "", -3: " \t"}
    result = cluster_by_jaccard(documents(spark, add_null_and_duplicate_ids(texts)))
    assert collect_by_id(result, "n_links", "class_id", "kept") == brute_force_clusters(
        texts
    )


def test_large_cluster_with_exact_duplicates_and_varying_similarity(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "_BLOCK_SHINGLES", 64 * jaccard_join._MIN_WEIGHT)
    rng = random.Random(3)
    base_words = generate_words(rng, 300)
    rows = [
        apply_random_edits(rng, base_words, num_edits)
        for num_edits in [1] * 800 + list(range(2, 22)) * 5
    ]
    texts = {doc_id: " ".join(words) for doc_id, words in enumerate(rows + rows[::30])}
    result = cluster_by_jaccard(documents(spark, texts.items()))
    assert collect_by_id(result, "n_links", "class_id", "kept") == brute_force_clusters(
        texts
    )


def test_deduplicates_pairs_at_threshold_but_not_below(spark):
    rng, texts = random.Random(1), {}
    for doc_id in range(0, 1200, 2):
        words = generate_words(rng, 104)
        num_shared = 80 if doc_id < 600 else 79
        texts |= {
            doc_id: " ".join(words),
            doc_id + 1: " ".join(words[: num_shared + 4]),
        }
    docs = documents(spark, texts.items())
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert set(collect_by_id(deduplicated_df)) == set(texts) - set(range(1, 600, 2))


def test_pruning_bound_is_where_posterior_reaches_tolerance():
    settings = JaccardSettings(tolerance=1e-3)
    rates = np.linspace(0, 1, 200_001)

    def compute_posterior(num_matches, num_compared):
        density = rates**num_matches * (1 - rates) ** (num_compared - num_matches)
        return density[rates >= 0.8 + 0.2 / 256].sum() / density.sum()

    for num_compared in (20, 80, 160):
        min_matches = settings.least_matches(num_compared)
        assert (
            compute_posterior(min_matches - 1, num_compared)
            < 1e-3
            <= compute_posterior(min_matches, num_compared)
        )


def test_pruning_drops_half_overlap_pairs_and_keeps_pairs_at_threshold():
    rng, texts = random.Random(2), []
    for words in (generate_words(rng, 104) for _ in range(300)):
        texts += [" ".join(words[: num_shared + 4]) for num_shared in (100, 80, 50)]
    batch = pa.record_batch({"id": range(900), "text": texts})
    signatures = jaccard_join._compute_signatures(batch, JaccardSettings())
    bands = to_matrix(signatures["signature"]).T
    base_indices = np.arange(0, 900, 3)
    at_threshold, _ = jaccard_join._prune_pairs(
        bands, base_indices, base_indices + 1, JaccardSettings()
    )
    half_overlap, _ = jaccard_join._prune_pairs(
        bands, base_indices, base_indices + 2, JaccardSettings()
    )
    assert len(at_threshold) == 300 and len(half_overlap) <= 3


def test_invalid_settings_raise_value_error():
    with pytest.raises(ValueError):
        JaccardSettings(band_size=8)


def test_empty_input_returns_no_rows(spark):
    assert cluster_by_jaccard(documents(spark, [])).collect() == []


def test_job_matches_brute_force(spark, medium_dir):
    texts = dict(jobs.read_table(spark, medium_dir).select("doc_id", "text").collect())
    result = jobs.near_copies(spark, medium_dir)
    assert collect_by_id(result, "n_links", "class_id", "kept") == brute_force_clusters(
        texts
    )
