"""Test the graph operators and zone network against dense-matrix reference implementations."""

import numpy as np
import pytest

from tests.comparing import assert_same_rows, run_sql
from tripmart.network.zones import DAMPING, zone_flow_rank, zone_travel_times
from tripmart.operators.graphs import (
    find_shortest_paths,
    page_rank,
    find_connected_components,
)
from tripmart.schemas import create_literal_df

LOCATIONS_SQL = (
    "SELECT DISTINCT locationid FROM taxi_zone_dim WHERE locationid IS NOT NULL"
)
KNOWN_ZONE_TRIPS_SQL = f"fhvhv_trips WHERE pulocationid IN ({LOCATIONS_SQL}) AND dolocationid IN ({LOCATIONS_SQL})"


def create_bigint_df(spark, rows, *column_names):
    return create_literal_df(spark, rows, dict.fromkeys(column_names, "bigint"))


def reference_pagerank(nodes, edges):
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[nodes.index(source), nodes.index(target)] = weight
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = weights / weights.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(nodes)) - DAMPING * transition_matrix.T, np.ones(len(nodes))
    )
    return dict(zip(nodes, scores / scores.sum()))


def reference_shortest_paths(edges):
    nodes = sorted({node for edge in edges for node in edge[:2]})
    cost = np.full((len(nodes), len(nodes)), np.inf)
    hops = np.ones_like(cost)
    for source, target, edge_cost in edges:
        cost[nodes.index(source), nodes.index(target)] = edge_cost
    for via in range(len(nodes)):
        via_cost = cost[:, [via]] + cost[via]
        via_hops = hops[:, [via]] + hops[via]
        is_better = (via_cost < cost) | ((via_cost == cost) & (via_hops < hops))
        cost, hops = np.where(is_better, via_cost, cost), np.where(
            is_better, via_hops, hops
        )
    return [
        (nodes[row], nodes[col], int(cost[row, col]), int(hops[row, col]))
        for row, col in np.argwhere(np.isfinite(cost))
        if row != col
    ]


def test_flow_rank_matches_reference_pagerank(spark, data_dir):
    nodes = [node for (node,) in run_sql(data_dir, LOCATIONS_SQL)[1]]
    _, edges = run_sql(
        data_dir,
        f"SELECT pulocationid, dolocationid, count(*) FROM {KNOWN_ZONE_TRIPS_SQL} GROUP BY ALL",
    )
    rows = zone_flow_rank(spark, data_dir).collect()
    assert len(rows) == len(nodes)
    scores = {row.locationid: row.score for row in rows}
    assert scores == pytest.approx(reference_pagerank(nodes, edges), rel=1e-7)
    for row in rows:
        assert row.trips_out == sum(
            weight for node, _, weight in edges if node == row.locationid
        )
        assert row.trips_in == sum(
            weight for _, node, weight in edges if node == row.locationid
        )


@pytest.mark.parametrize(
    "links",
    [
        [],
        [(0, 1, 1), (1, 0, 1), (2, 0, 5)],
        [(node, (node + 1) % 24 or 6, 1) for node in range(24)],
    ],
    ids=["no links", "swing", "tail into a long cycle"],
)
def test_page_rank_converges_on_edgeless_and_periodic_graphs(spark, links):
    nodes = list(range(25))
    scores_df = page_rank(
        create_bigint_df(spark, zip(nodes), "node"),
        create_bigint_df(spark, links, "source", "target", "weight"),
        DAMPING,
    )
    assert dict(scores_df.collect()) == pytest.approx(
        reference_pagerank(nodes, links), rel=1e-7
    )


def test_travel_times_match_shortest_paths_over_median_durations(spark, data_dir):
    _, edges = run_sql(
        data_dir,
        f"""SELECT pulocationid, dolocationid, list_sort(list(trip_time))[(count(*) + 1) // 2]
        FROM {KNOWN_ZONE_TRIPS_SQL} AND pulocationid <> dolocationid AND trip_time BETWEEN 1 AND 86400
        GROUP BY ALL""",
    )
    direct_times = {edge[:2]: edge[2] for edge in edges}
    expected = [
        (*path, direct_times.get(path[:2])) for path in reference_shortest_paths(edges)
    ]
    assert_same_rows(zone_travel_times(spark, data_dir), expected)


def test_shortest_paths_handle_long_chains_and_break_ties_by_fewest_hops(spark):
    edges = [(node, (node + 1) % 40, 2) for node in range(40)]
    edges += [(3, 9, 12), (10, 30, 41), (50, 0, 86400), (60, 61, 1)]
    paths_df = find_shortest_paths(
        create_bigint_df(spark, edges, "source", "target", "cost")
    )
    assert_same_rows(paths_df, reference_shortest_paths(edges))


def test_connected_components_handle_long_chains_and_cycles(spark):
    chain = [(node, node + 1) for node in range(70)]
    cycle = [(node, node + 1 if node < 99 else 70) for node in range(70, 100)]
    edges_df = create_bigint_df(
        spark, [*chain, *cycle, (-5, -5), (200, 201), (201, 200)], "node", "target"
    )
    labels = dict(find_connected_components(edges_df).collect())
    assert labels == {**dict.fromkeys(range(100), 70), -5: -5, 200: 200, 201: 200}
