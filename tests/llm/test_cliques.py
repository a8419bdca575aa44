"""Tests for clique resolution and tiling, using 1D points linked at a distance of at most 1."""

from collections import Counter, defaultdict
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import collect_by_id, create_df
from tripmart.llm.cliques import resolve_cliques


def run_clique_resolution(spark, positions, buckets, centre=np.median):
    """Return the clique results by ID and the count of each bucket's candidate pairs across tiles."""
    rows = [
        (bucket, point, 1) for bucket, points in enumerate(buckets) for point in points
    ]
    members_df = create_df(
        spark, rows, bucket=pa.int64(), id=pa.int64(), weight=pa.int64()
    )
    rows = [(point, 2, position) for point, position in enumerate(positions)]
    points_df = create_df(
        spark, rows, id=pa.int64(), copies=pa.int64(), place=pa.float64()
    )
    resolved_df, tiles_df = resolve_cliques(
        members_df,
        10,
        lambda ids: points_df.join(ids, "id"),
        lambda anchors, rows: abs(
            rows["place"].to_numpy() - centre(anchors["place"].to_numpy())
        ),
        radius=1.0,
    )
    points_by_tile = defaultdict(lambda: defaultdict(list))
    pair_counts = Counter()
    for bucket, tile, side, point in tiles_df.collect():
        points_by_tile[bucket, tile][side].append(point)
    for (bucket, _), sides in points_by_tile.items():
        pairs = [*product(sides[-1], sides[1]), *combinations(sides[0], 2)]
        pair_counts.update((bucket, *sorted(pair)) for pair in pairs)
    return collect_by_id(resolved_df, "links", "reaches"), pair_counts


def test_dense_clusters_skip_pairwise_comparison_across_buckets_with_outliers(spark):
    positions = [*np.linspace(0, 0.4, 3000), *np.linspace(7, 7.4, 100), 50.0, 50.5]
    buckets = [[*range(2000), 3100, 3101], range(1500, 3000), range(3000, 3100)]
    resolved, pair_counts = run_clique_resolution(spark, positions, buckets)
    first_clique = range(3000)
    second_clique = range(3000, 3100)
    assert resolved == dict.fromkeys(first_clique, (2 * 2999, 0)) | dict.fromkeys(
        second_clique, (2 * 99, 3000)
    )
    assert pair_counts == {(0, 3100, 3101): 1}


@pytest.mark.parametrize("centre", [np.median, np.max])
def test_sparse_cluster_edges_are_covered_exactly_once_for_any_centre(spark, centre):
    # Many of these points lie exactly on the distance thresholds for the clique and its fringe.
    positions = np.arange(200) // 5 / 8
    resolved, pair_counts = run_clique_resolution(
        spark, positions, [range(200)], centre
    )
    assert resolved and set(pair_counts.values()) == {1}
    for left, right in combinations(range(200), 2):
        is_resolved = left in resolved and right in resolved
        if positions[right] - positions[left] <= 1:
            assert is_resolved != ((0, left, right) in pair_counts)
        else:
            assert not is_resolved
