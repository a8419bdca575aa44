"""Link large groups of near-duplicates without pairwise comparisons.

Oversized buckets that share members are merged into a group. A few sampled anchors define the
group's centre, and each member is compared only with that centre. If items link up to a maximum
distance, the *radius*, then by the triangle inequality:

- members within half a radius of the centre all link with each other and form the group's *clique*;
- members more than 1.5 radii from the centre cannot link with any clique member.

Only the members between those bounds still need to be compared with the clique. This holds for any
centre, so a poorly chosen one increases run time but never loses a link.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.components import connected_components
from tripmart.llm.tables import materialise, materialise_for_join
from tripmart.llm.tiles import (
    assign_bipartite_tiles,
    assign_tiles,
    map_tiles,
    find_candidate_buckets,
)

# Takes a DataFrame of ids and returns the ``id``, ``copies`` and content of those items.
FetchFn = Callable[[DataFrame], DataFrame]
# Takes anchors and members and returns each member's distance from the anchors' centre.
# The centre must not depend on the order of the anchors.
DistanceFn = Callable[[pa.RecordBatch, pa.RecordBatch], np.ndarray]

_NUM_ANCHORS = 15
# Below these bucket sizes, pairwise comparison is cheaper than the passes needed to find a clique.
_LEAST_BLOCKS, _LEAST_CROWD = 8, 4 * _NUM_ANCHORS
# Members this close to either bound are compared explicitly, so rounding cannot affect a link.
_DISTANCE_TOLERANCE = 1e-9


def resolve_cliques(
    members: DataFrame,
    block_weight: int,
    fetch_fn: FetchFn,
    distance_fn: DistanceFn,
    radius: float,
) -> tuple[DataFrame, DataFrame]:
    """Return link summaries for all pairs within cliques, and tiles for the remaining pairs.

    ``members`` has columns ``bucket``, ``id`` and ``weight``. A small bucket can still put two
    members of a clique in the same tile, so callers must skip pairs that :func:`with_cliques`
    assigns to the same clique.
    """
    buckets = find_candidate_buckets(members, block_weight)
    is_oversized = (F.col("blocks") >= _LEAST_BLOCKS) & (F.col("count") >= _LEAST_CROWD)
    tiles = assign_tiles(members, buckets.filter(~is_oversized))
    if buckets.filter(is_oversized).isEmpty():
        return (
            members.filter("false").selectExpr("id", "0L AS links", "id AS reaches"),
            tiles,
        )

    oversized = materialise(
        members.join(buckets.filter(is_oversized), "bucket", "left_semi")
    )
    distances = materialise(
        _compute_centre_distances(
            _merge_overlapping_buckets(oversized), block_weight, fetch_fn, distance_fn
        )
    )
    in_clique = F.col("distance") < radius / 2 - _DISTANCE_TOLERANCE
    in_link_range = F.col("distance") <= radius * 3 / 2 + _DISTANCE_TOLERANCE

    oversized = oversized.join(distances.select("id", "distance"), "id")
    non_clique = oversized.filter(~in_clique)
    bipartite = oversized.filter(in_link_range).withColumn(
        "side", F.when(in_clique, -1).otherwise(1)
    )
    tiles = tiles.union(
        assign_tiles(non_clique, find_candidate_buckets(non_clique, block_weight))
    )
    return _link_clique_members(distances.filter(in_clique)), tiles.union(
        assign_bipartite_tiles(bipartite, block_weight)
    )


def with_cliques(items: DataFrame, clique_links: DataFrame) -> DataFrame:
    """Add a ``clique`` column that two items share only if ``clique_links`` covers their link."""
    cliques = clique_links.select("id", F.col("reaches").alias("clique"))
    return items.join(cliques, "id", "left").withColumn(
        "clique", F.coalesce("clique", "id")
    )


def _merge_overlapping_buckets(memberships: DataFrame) -> DataFrame:
    """Return one row per member, with the smallest ``bucket`` reachable through shared members."""
    members = materialise(
        memberships.groupBy("id", "weight").agg(
            F.collect_set("bucket").alias("buckets")
        )
    )
    members = members.withColumn("node", F.array_min("buckets"))
    overlaps = materialise(members.select("node", F.explode("buckets")).distinct())
    return members.join(
        materialise_for_join(connected_components(overlaps)), "node", "left"
    ).select(F.coalesce("component", "node").alias("bucket"), "id", "weight")


def _compute_centre_distances(
    members: DataFrame, block_weight: int, fetch_fn: FetchFn, distance_fn: DistanceFn
) -> DataFrame:
    """Compute each member's ``distance`` from its group's centre, replicating anchors per block."""

    def compute_tile_distances(
        rows: pa.RecordBatch, offsets: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        sides = rows["side"].to_numpy()
        for start, stop in pairwise(offsets):
            split = start + np.count_nonzero(sides[start:stop] < 0)
            if split < stop:
                block = rows[split:stop]
                distances = pa.array(distance_fn(rows[start:split], block))
                yield block.select(["bucket", "id", "copies"]).append_column(
                    "distance", distances
                )

    sample_hash = F.xxhash64("bucket", "id")
    anchors = (
        members.groupBy("bucket", F.pmod(sample_hash, F.lit(_NUM_ANCHORS)))
        .agg(F.min_by("id", F.struct(sample_hash, "id")).alias("id"))
        .selectExpr("bucket", "id", "0L AS weight", "-1 AS side")
    )
    bipartite = anchors.union(members.selectExpr("bucket", "id", "weight", "1 AS side"))
    tiles = assign_bipartite_tiles(bipartite, block_weight).join(
        fetch_fn(materialise_for_join(members.select("id"))), "id"
    )
    return map_tiles(
        tiles,
        compute_tile_distances,
        "bucket long, id long, copies long, distance double",
    )


def _link_clique_members(cliques: DataFrame) -> DataFrame:
    """Return link summaries that connect each member to every other member of its ``bucket``."""
    totals = cliques.groupBy("bucket").agg(
        F.sum("copies").alias("total"), F.min("id").alias("reaches")
    )
    return cliques.join(materialise_for_join(totals), "bucket").selectExpr(
        "id", "total - copies AS links", "reaches"
    )
