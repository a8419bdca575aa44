"""Cluster near-duplicate embeddings using a forest of random-projection spill trees.

Each tree splits its nodes along random directions until they are small enough. Vectors close to a
split go to both children. Vectors that share a leaf are compared by exact cosine similarity, and
the resulting links are merged into connected components.

The trees are built over all vectors, several levels per pass, and are stored only as a table of
vector-to-node assignments.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.arrays import from_matrix, counts_to_offsets, to_matrix
from tripmart.llm.cliques import resolve_cliques, with_cliques
from tripmart.llm.components import (
    LINK_SUMMARY_SCHEMA,
    assign_clusters,
    summarise_links,
    select_representatives,
)
from tripmart.llm.tables import deduplicate_by_key, materialise, materialise_for_join
from tripmart.llm.tiles import map_tiles, compute_intersection_sizes
from tripmart.operators.broadcast import broadcast_if_few_rows

_LEVELS_PER_PASS = 6


@dataclass(frozen=True)
class ForestSettings:
    """Similarity threshold and recall settings for the spill-tree forest.

    ``spill`` is the width of the overlap at a split, relative to the typical projected distance of
    a pair at the threshold. With the defaults, a split separates such a pair about 2% of the time,
    so the whole forest misses it about once in 10,000 times even at a depth of 20 levels.
    """

    threshold: float = 0.98
    trees: int = 8
    leaf_size: int = 512
    spill: float = 0.4
    seed: int = 0

    def __post_init__(self) -> None:
        if not (-1 <= self.threshold < 1 and 0 <= self.spill <= 1):
            raise ValueError(
                "The threshold is a cosine below 1, and the spill is from 0 to 1."
            )
        if self.trees < 1 or self.leaf_size < 2:
            raise ValueError(
                "A forest needs a tree, and a leaf needs room for two vectors."
            )

    @property
    def gap(self) -> float:
        """The Euclidean distance between two unit vectors at the similarity threshold."""
        return math.sqrt(2 - 2 * self.threshold)


def cluster_embeddings(
    vectors: DataFrame, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Cluster rows with the same ``label`` whose ``embedding`` meets the cosine threshold.

    Returns one row per vector: ``vec_id``, the number of other vectors it links with (``n_links``),
    the smallest id in its connected component (``component_id``), and whether that is its own id
    (``kept``). Every link is verified in double precision and counted once, in the first leaf that
    contains the pair. In a large, dense cluster, comparing each vector with the centre is enough
    to establish all links.

    A vector has no links if it is null, empty or zero, if any element is null or non-finite, or if
    its label is null. Vectors of different lengths never link. Exact duplicates add no comparisons.
    Empty input returns no rows. Null and duplicate ids are handled by ``deduplicate_by_key``.
    """
    embeddings = vectors.select(
        F.col("vec_id").cast("long").alias("id"), "label", "embedding"
    )
    is_valid = F.expr(
        "label IS NOT NULL AND forall(embedding, x -> abs(x) < double('inf'))"
        " AND exists(embedding, x -> x != 0)"
    )
    content_hash = F.unhex(F.sha2(F.to_json(F.struct("label", "embedding")), 256))
    items = materialise(
        deduplicate_by_key(embeddings, "id", "embedding").withColumn(
            "content", F.when(is_valid, content_hash)
        )
    )
    representatives = materialise(select_representatives(items))

    members = _build_forest(representatives, settings)
    leaves = members.groupBy("id").agg(F.collect_list("bucket").alias("leaves"))
    clique_links, tiles = resolve_cliques(
        members.withColumn("weight", F.lit(1)),
        settings.leaf_size,
        lambda ids: representatives.select("id", "copies", "embedding").join(
            ids, "id", "left_semi"
        ),
        _compute_distances,
        radius=settings.gap,
    )
    details = with_cliques(representatives.drop("content"), clique_links).join(
        leaves, "id"
    )
    link_summaries = map_tiles(
        tiles.join(details, "id"),
        lambda rows, offsets: _compare_tiles(rows, offsets, settings.threshold),
        LINK_SUMMARY_SCHEMA,
    )
    clusters = assign_clusters(
        items, representatives, link_summaries.union(clique_links)
    )
    return clusters.toDF("vec_id", "n_links", "component_id", "kept")


def _build_forest(vectors: DataFrame, settings: ForestSettings) -> DataFrame:
    """Assign each ``id`` to its leaves (``bucket``). Only dense clusters exceed the leaf size."""
    nodes = vectors.withColumn(
        "tree", F.explode(F.lit(list(range(settings.trees))))
    ).select(
        "id",
        "tree",
        F.xxhash64("tree", "label", F.size("embedding")).alias("node"),
        F.lit(True).alias("divisible"),
    )
    leaves = []
    for depth in count(0, _LEVELS_PER_PASS):
        sizes = nodes.filter("divisible").groupBy("node").count()
        oversized = materialise(
            sizes.filter(F.col("count") > settings.leaf_size).select("node")
        )
        if not (num_oversized := oversized.count()):
            break
        oversized = broadcast_if_few_rows(oversized, num_oversized)
        leaves.append(nodes.join(oversized, "node", "left_anti"))
        nodes_to_split = nodes.join(oversized, "node", "left_semi").drop("divisible")
        nodes = materialise(
            _split_nodes(
                materialise(_project(nodes_to_split, vectors, depth, settings)),
                settings,
            )
        )
    return reduce(DataFrame.unionByName, leaves, nodes).select(
        "id", F.col("node").alias("bucket")
    )


def _project(
    nodes: DataFrame, vectors: DataFrame, depth: int, settings: ForestSettings
) -> DataFrame:
    """Project each unit vector onto its tree's directions for the next levels, as ``along``."""

    def project_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch["embedding"].value_lengths().to_numpy()
            trees = batch["tree"].to_numpy()
            for tree, length in sorted(set(zip(trees.tolist(), lengths.tolist()))):
                rows = batch.filter((trees == tree) & (lengths == length))
                rng = np.random.default_rng([settings.seed, tree, depth])
                directions = rng.standard_normal((length, _LEVELS_PER_PASS))
                projections = from_matrix(
                    (_normalise_vectors(rows) @ directions).astype(np.float32)
                )
                yield rows.select(["id", "tree", "node"]).append_column(
                    "along", projections
                )

    with_vectors = nodes.join(vectors.select("id", "embedding"), "id")
    return with_vectors.mapInArrow(
        project_batches, "id long, tree int, node long, along array<float>"
    )


def _split_nodes(nodes: DataFrame, settings: ForestSettings) -> DataFrame:
    """Route each vector through the next levels of its node, to one or both sides of each split.

    Splits use the midpoint of the node's range rather than the median, which would tend to fall
    inside a cluster of near-duplicates. A level is skipped if the node is no wider than such a
    cluster, or is already small enough.
    """
    projections = {
        f"cut_{level}": F.col("along")[level] for level in range(_LEVELS_PER_PASS)
    }
    split_points = [
        F.when(
            (F.count("*") > settings.leaf_size * 2**level / 4)
            & (F.stddev_pop(projection) > settings.gap),
            (F.min(projection) + F.max(projection)) / 2,
        ).alias(name)
        for level, (name, projection) in enumerate(projections.items())
    ]
    rows = nodes.join(
        materialise_for_join(nodes.groupBy("node").agg(*split_points)), "node"
    )
    margin = settings.spill * settings.gap / 2
    for name, projection in projections.items():
        signed_distance = projection - F.col(name)
        sides = F.when(F.abs(signed_distance) <= margin, F.lit([False, True]))
        rows = rows.withColumn(
            "side", F.explode(sides.otherwise(F.array(signed_distance > 0)))
        )
        rows = rows.withColumn("node", F.xxhash64("node", "side"))
    return rows.select(
        "id", "tree", "node", F.coalesce(*projections).isNotNull().alias("divisible")
    )


def _normalise_vectors(rows: pa.RecordBatch) -> np.ndarray:
    vectors = to_matrix(rows["embedding"]).astype(np.float64)
    # Rescale first to avoid overflow or underflow when squaring.
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _compute_distances(anchors: pa.RecordBatch, rows: pa.RecordBatch) -> np.ndarray:
    """Return each unit vector's distance from the anchors' median, which is robust to outliers."""
    return np.linalg.norm(
        _normalise_vectors(rows) - np.median(_normalise_vectors(anchors), axis=0),
        axis=1,
    )


def _compare_tiles(
    batch: pa.RecordBatch, offsets: np.ndarray, threshold: float
) -> Iterator[pa.RecordBatch]:
    for start, stop in pairwise(offsets):
        rows = batch[start:stop]
        vectors = _normalise_vectors(rows)
        sides = rows["side"].to_numpy()
        left_indices = np.flatnonzero(sides <= 0)
        right_indices = np.flatnonzero(sides >= 0)
        left, right = np.nonzero(
            vectors[left_indices] @ vectors[right_indices].T >= threshold
        )
        left = left_indices[left]
        right = right_indices[right]
        cliques = rows["clique"].to_numpy()
        if (is_link := (left < right) & (cliques[left] != cliques[right])).any():
            leaves = rows["leaves"].flatten().to_numpy()
            is_earlier = leaves < rows["bucket"][0].as_py()
            leaf_offsets = counts_to_offsets(is_earlier)[
                counts_to_offsets(rows["leaves"].value_lengths().to_numpy())
            ]
            is_link &= (
                compute_intersection_sizes(leaves[is_earlier], leaf_offsets)[
                    left, right
                ]
                == 0
            )
            yield summarise_links(rows, left[is_link], right[is_link])
