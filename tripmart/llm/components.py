"""Compute each item's cluster and link count from the links between items.

Exact duplicates are compared through a single representative. Tasks emit one summary row per linked
item rather than per link, holding the item's link count and smallest reachable id within that task.
"""

from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.tables import materialise
from tripmart.operators.broadcast import broadcast_if_few_rows

LINK_SUMMARY_SCHEMA = "id long, links long, reaches long"


def select_representatives(items: DataFrame) -> DataFrame:
    """Return one row per non-null ``content``, with the smallest ``id``, the number of ``copies``
    and the remaining columns, which must be functionally dependent on the content."""
    first_values = [
        F.first(name).alias(name)
        for name in items.columns
        if name not in ("id", "content")
    ]
    return (
        items.filter("content IS NOT NULL")
        .groupBy("content")
        .agg(F.min("id").alias("id"), F.count("*").alias("copies"), *first_values)
    )


def summarise_links(
    rows: pa.RecordBatch, left: np.ndarray, right: np.ndarray
) -> pa.RecordBatch:
    """Aggregate links between ``rows`` (``id``, ``copies``) into one summary per linked item."""
    ids = rows["id"].to_numpy()
    copies = rows["copies"].to_numpy()
    link_counts = np.bincount(left, copies[right], len(ids)) + np.bincount(
        right, copies[left], len(ids)
    )
    roots = _find_roots(len(ids), left, right)
    min_ids = ids.copy()
    np.minimum.at(min_ids, roots, ids)
    link_summaries = {
        "id": ids,
        "links": link_counts.astype(np.int64),
        "reaches": min_ids[roots],
    }
    return pa.record_batch(link_summaries).filter(link_counts > 0)


def _find_roots(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run vectorised union-find: attach each root to a smaller one, then compress the paths."""
    roots = np.arange(num_nodes)
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def assign_clusters(
    items: DataFrame, representatives: DataFrame, link_summaries: DataFrame
) -> DataFrame:
    """Return each item's ``id``, ``n_links``, ``class_id`` (smallest reachable id) and ``kept``.

    ``representatives`` comes from :func:`select_representatives`, and ``link_summaries`` must count
    each link between them exactly once. Exact duplicates link with each other, and items with null
    ``content`` have no links.
    """
    link_summaries = materialise(link_summaries)
    link_counts = link_summaries.groupBy("id").agg(F.sum("links").alias("links"))
    clusters = connected_components(link_summaries.select("id", "reaches")).toDF(
        "id", "class_id"
    )
    # Materialise so that the join below can split partitions skewed by heavily duplicated content.
    linked = materialise(
        representatives.join(link_counts, "id", "left")
        .filter("copies > 1 OR links > 0")
        .join(clusters, "id", "left")
        .selectExpr(
            "content",
            "copies - 1 + nvl(links, 0) AS n_links",
            "nvl(class_id, id) AS class_id",
        )
    )
    return items.join(linked, "content", "left").selectExpr(
        "id",
        "nvl(n_links, 0) AS n_links",
        "nvl(class_id, id) AS class_id",
        "nvl(class_id, id) = id AS kept",
    )


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each ``node`` to the smallest node in its ``component``, omitting that smallest node.

    Alternates the large-star and small-star steps of Kiveris et al. (2014) until every component
    is a star around its smallest node. The edge count never grows, and each node's neighbours are
    reduced to a minimum and maximum before the shuffle, so high-degree nodes do not cause skew.
    """
    edges = pairs.toDF("one", "other").filter("one != other")
    edges = edges.selectExpr("greatest(one, other) AS high", "least(one, other) AS low")
    # Each step joins one endpoint of every edge to that endpoint's smallest neighbour.
    large_star = "low", ("high", "nvl(lowest, low) AS low")
    small_star = "high", (
        "IF(lowest < low, low, high) AS high",
        "nvl(lowest, low) AS low",
    )
    for join_key, edge_exprs in cycle([large_star, small_star]):
        unconverged = materialise(
            edges.selectExpr("stack(2, high, low, low, high) AS (node, neighbour)")
            .groupBy("node")
            .agg(
                F.min("neighbour").alias("lowest"), F.max("neighbour").alias("highest")
            )
            .filter("lowest < node AND lowest < highest")
            .select(F.col("node").alias(join_key), "lowest")
        )
        if not (num_unconverged := unconverged.count()):
            break
        with_lowest = edges.join(
            broadcast_if_few_rows(unconverged, num_unconverged), join_key, "left"
        )
        edges = materialise(with_lowest.selectExpr(*edge_exprs))
    return edges.distinct().toDF("node", "component")
