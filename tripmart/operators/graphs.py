"""Graph algorithms implemented as iterative joins and aggregations.

Node IDs are integers, and edges are directed from ``source`` to ``target``. Intermediate results
are checkpointed to the shared scratch directory to truncate lineage and tolerate executor loss.
"""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.operators.broadcast import broadcast_if_few_rows
from tripmart.scratch import truncate_lineage

_STEPS_PER_PASS = 7
# Path cost and hop count are packed into one integer, cost * _COST_UNIT + hops, so that a single
# min() selects the lowest cost and breaks ties by fewest hops.
_COST_UNIT = 2**20


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float, tolerance: float = 1e-8
) -> DataFrame:
    """Compute each ``node``'s PageRank ``score``, its stationary probability in a random walk.

    With probability ``damping`` the walk follows an edge in proportion to its ``weight``; otherwise,
    or at a dangling node, it teleports to a random node. Scores are the normalized expected visits
    before teleporting, with one walk starting at each node. Visits are accumulated iteratively and
    extrapolated every few steps to accelerate convergence.
    """
    probability = (
        damping * F.col("weight") / F.sum("weight").over(Window.partitionBy("source"))
    )
    # Zero-weight self-loops keep every node in each step's result and preserve its other columns.
    self_loops = nodes.selectExpr("node AS source", "node AS target", "0D AS share")
    transitions = truncate_lineage(
        edges.select("source", "target", probability.alias("share")).union(self_loops)
    )

    step_cols = [f"step_{i}" for i in range(_STEPS_PER_PASS + 1)]
    state = nodes.selectExpr("node", "0D AS visits", f"1D AS {step_cols[0]}")
    residual = 0 if transitions.isEmpty() else 1
    while residual > tolerance:
        for prev_col, next_col in pairwise(step_cols):
            passthrough = (
                f"max({name}) FILTER (WHERE source = target)"
                for name in state.columns[1:]
            )
            # Each step leaves the state partitioned by node, which is the next step's join key.
            state = (
                transitions.join(state.hint("shuffle_hash"), F.expr("source = node"))
                .groupBy("target")
                .agg(*map(F.expr, passthrough), F.expr(f"sum(share * {prev_col})"))
                .toDF(*state.columns, next_col)
            )
        state, residual = _extrapolate(truncate_lineage(state), step_cols)
    total_visits = state.agg(F.sum("visits")).scalar()
    return state.select("node", (F.col("visits") / total_visits).alias("score"))


def _extrapolate(state: DataFrame, step_cols: Sequence[str]) -> tuple[DataFrame, float]:
    """Apply reduced rank extrapolation, combining the partial sums to minimize the residual.

    Returns the updated state and the root mean square of the residual.
    """
    by_step = state.select(
        F.posexplode(F.array(*step_cols)).alias("step", "value"), *step_cols
    )
    mean_products = by_step.groupBy("step").agg(
        *(F.expr(f"avg(value * {col})") for col in step_cols)
    )
    gram_matrix = np.array([row[1:] for row in sorted(mean_products.collect())])
    # A small ridge term keeps the matrix invertible when steps are collinear.
    gram_matrix += np.eye(len(step_cols)) * gram_matrix.trace() * 1e-14
    coefficients = np.linalg.solve(gram_matrix, np.ones(len(step_cols)))
    residual = float(coefficients.sum() ** -0.5)
    coefficients /= coefficients.sum()

    def weighted_sum_sql(weights: np.ndarray) -> str:
        return " + ".join(
            f"{weight!r}D * {col}" for weight, col in zip(weights.tolist(), step_cols)
        )

    visits = f"visits + {weighted_sum_sql(1 - coefficients.cumsum())} AS visits"
    return (
        state.selectExpr(
            "node", visits, f"{weighted_sum_sql(coefficients)} AS {step_cols[0]}"
        ),
        residual,
    )


def find_connected_components(pointers: DataFrame) -> DataFrame:
    """Label the connected components of a graph where each ``node`` has exactly one ``target``.

    Every path leads to its component's only cycle, so the lowest node ID on that cycle is used as
    the ``component`` label. Pointer jumping doubles the distance covered in each iteration.
    """
    state = pointers.selectExpr("node", "target", "target AS ahead", "node AS lowest")
    while True:
        successors = state.selectExpr(
            "node AS ahead", "ahead AS beyond", "lowest AS lowest_ahead"
        )
        state = truncate_lineage(
            state.join(successors, "ahead").selectExpr(
                "node",
                "target",
                "beyond AS ahead",
                "least(lowest, lowest_ahead) AS lowest",
                "lowest_ahead AS component",
            )
        )
        targets = state.selectExpr("node AS target", "component AS target_component")
        if (
            state.join(targets, "target")
            .filter("component != target_component")
            .isEmpty()
        ):
            return state.select("node", "component")


def find_shortest_paths(edges: DataFrame) -> DataFrame:
    """Find the minimum ``cost`` and its hop count (``legs``) for each reachable pair of nodes.

    Paths back to the source are excluded, and ties go to the fewest hops. Edges must have a positive
    integer ``cost``, with at most one per pair. A shortest path of more than n hops starts with one
    of exactly n hops, so each iteration joins only those with all known shortest paths, doubling n.
    Candidates are reduced to one per pair as they are generated.
    """
    max_hops = 1
    paths = edges.selectExpr("source", "target", f"cost * {_COST_UNIT} + 1 AS length")
    while True:
        is_frontier = F.expr(f"length % {_COST_UNIT} = {max_hops}")
        path_count, frontier_count = paths.agg(
            F.count("*"), F.count_if(is_frontier)
        ).first()
        if not frontier_count:
            break
        prefixes = paths.filter(is_frontier).toDF("source", "stop", "so_far")
        suffixes = broadcast_if_few_rows(
            paths.toDF("stop", "target", "length"), path_count
        )
        # The join fans out, so repartition the prefixes across all cores even if there are few.
        extended = (
            prefixes.repartition(
                edges.sparkSession.sparkContext.defaultParallelism, "source"
            )
            .join(suffixes, "stop")
            .filter("source != target")
            .selectExpr("source", "target", "so_far + length AS length")
        )
        candidates = paths.unionByName(extended).groupBy("source", "target")
        paths = truncate_lineage(candidates.agg(F.min("length").alias("length")))
        max_hops *= 2
    return paths.selectExpr(
        "source",
        "target",
        f"length DIV {_COST_UNIT} AS cost",
        f"int(length % {_COST_UNIT}) AS legs",
    )
