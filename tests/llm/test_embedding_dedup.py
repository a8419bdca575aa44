"""Tests for the projection forest and connected components against brute-force results."""

import random

import numpy as np
import pyarrow as pa

from tests.llm.corpora import (
    collect_by_id,
    brute_force_components,
    create_df,
    add_clashing_columns,
)
from tripmart.llm import embedding_dedup, jobs
from tripmart.llm.components import connected_components
from tripmart.llm.embedding_dedup import ForestSettings, cluster_embeddings

COLUMNS = "n_links", "component_id", "kept"


def embeddings(spark, rows):
    types = {
        "vec_id": pa.int64(),
        "embedding": pa.list_(pa.float64()),
        "label": pa.int32(),
    }
    return add_clashing_columns(create_df(spark, rows, **types))


def test_deep_trees_find_pairs_and_clusters_in_uncentred_data(spark):
    rng = np.random.default_rng(0)
    base_vectors = rng.normal(size=(1500, 32)) + 0.7
    vectors = np.concatenate(
        [
            base_vectors,
            base_vectors[:400] + rng.normal(scale=0.24, size=(400, 32)),
            base_vectors[500] + rng.normal(scale=0.15, size=(300, 32)),
            np.tile(base_vectors[501], (100, 1)),
            base_vectors[501] + rng.normal(scale=0.09, size=(600, 32)),
        ]
    )
    rng.shuffle(vectors)
    labels = rng.choice(2, len(vectors), p=[0.8, 0.2])
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = np.triu(
        (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels), 1
    )
    expected = brute_force_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )

    rows = zip(range(len(vectors)), vectors.tolist(), labels.tolist())
    result = cluster_embeddings(embeddings(spark, rows), ForestSettings(leaf_size=48))
    actual = collect_by_id(result, *COLUMNS)
    assert all(
        actual[vec_id][0] <= degree for vec_id, (degree, _, _) in expected.items()
    )
    assert (
        sum(degree for degree, _, _ in actual.values()) >= 0.995 * 2 * adjacency.sum()
    )
    assert {i: row[1:] for i, row in actual.items()} == {
        i: row[1:] for i, row in expected.items()
    }


def test_leaves_respect_size_limit_and_overlap(spark):
    vectors = np.random.default_rng(1).normal(size=(3000, 16))
    df = embeddings(
        spark, [(i, vector, 0) for i, vector in enumerate(vectors.tolist())]
    )
    settings = ForestSettings(trees=1, leaf_size=100)
    distinct_df = df.selectExpr("vec_id AS id", "label", "embedding")
    members = embedding_dedup._build_forest(distinct_df, settings).toPandas()
    assert members["bucket"].value_counts().max() <= 100
    assert members["id"].nunique() == 3000 < len(members) < 6000


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    rows = [
        *((10 + i, vector, 0) for i, vector in enumerate(invalid_vectors * 2)),
        *(
            (1, [1.0, 1.0], 0),
            (1, [1.0, 1.0], 0),
            (1, [9.0, -1.0], 0),
            (None, [1.0, 1.0], 0),
        ),
        *((2, [1e200, 1e200], 0), (3, [1e-200, 1.1e-200], 0), (4, [-1.0, -1.0], 0)),
        *((5, [1.0, 1.0], None), (6, [1.0, 1.0], None)),
        *((7, [1.0, 1.0], 1), (8, [1.0, 1.0, 0.0], 0)),
    ]
    expected = brute_force_components(
        {row[0] for row in rows} - {None}, [(1, 2), (1, 3), (2, 3)]
    )
    assert (
        collect_by_id(cluster_embeddings(embeddings(spark, rows)), *COLUMNS) == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert cluster_embeddings(embeddings(spark, [])).collect() == []


def test_job_returns_one_row_per_vector(spark, small_dir):
    vec_ids = set(collect_by_id(jobs.read_table(spark, small_dir, "embeddings")))
    assert set(collect_by_id(jobs.near_vectors(spark, small_dir), *COLUMNS)) == vec_ids


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    edges = [
        *((node, node + 1) for node in range(40)),
        *((999, leaf) for leaf in range(100, 200)),
        *((rng.randrange(300, 600), rng.randrange(300, 600)) for _ in range(200)),
    ]
    components = brute_force_components(
        {node for edge in edges for node in edge}, edges
    )
    expected = {
        node: (root,) for node, (_, root, is_root) in components.items() if not is_root
    }
    edges_df = create_df(spark, edges + edges[:50], one=pa.int64(), other=pa.int64())
    assert collect_by_id(connected_components(edges_df), "component") == expected
