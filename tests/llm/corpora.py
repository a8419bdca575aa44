"""Helpers for building small test corpora. All words and texts are synthetic."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that collide with the operators' internal columns.
CLASHING_COLUMNS = (
    "id",
    "ids",
    "row",
    "count",
    "kept",
    "least",
    "size",
    "score",
    "start",
    "bucket",
    "content",
    "weight",
    "position",
    "stream",
    "dotted.name",
)


def generate_words(
    rng: random.Random, num_words: int, alphabet: str = "aeiostnrl"
) -> list[str]:
    """Generate random words of two to seven letters from ``alphabet``."""
    return [
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    ]


def create_df(
    spark: SparkSession, rows: Iterable[Sequence], **types: pa.DataType
) -> DataFrame:
    """Create a DataFrame with the given column names and Arrow types."""
    table = pa.Table.from_pylist(
        [dict(zip(types, row)) for row in rows], pa.schema(types)
    )
    return spark.createDataFrame(table)


def add_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns with colliding names, which operators must accept and leave unchanged."""
    return df.select("*", *(F.lit("extra").alias(name) for name in CLASHING_COLUMNS))


def documents(
    spark: SparkSession, rows: Iterable[Sequence], *columns: str
) -> DataFrame:
    """Create a DataFrame with ``doc_id``, string columns (default ``text``) and clashing columns."""
    types = dict.fromkeys(columns or ["text"], pa.string())
    return add_clashing_columns(create_df(spark, rows, doc_id=pa.int64(), **types))


def add_null_and_duplicate_ids(
    rows: dict[int, str | None],
) -> list[tuple[int | None, str | None]]:
    """Return the rows plus extras with null or duplicate IDs, which must not affect results."""
    doc_id, value = next((doc_id, value) for doc_id, value in rows.items() if value)
    return [
        (doc_id, value + " and more"),
        *rows.items(),
        (doc_id, value),
        (None, value),
    ]


def collect_by_id(df: DataFrame, *columns: str) -> dict[int, tuple]:
    """Collect ``columns`` into a dict keyed by the first column of ``df``, which must be unique."""
    rows = df.select(df.columns[0], *columns).collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: tuple(row[1:]) for row in rows}


def brute_force_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, tuple]:
    """Map each ID to its degree, its connected component's lowest ID, and whether it is that ID."""
    neighbours = {node: set() for node in ids}
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    component_ids = {}
    for start in sorted(neighbours):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = start
                stack += neighbours[node]
    return {
        node: (len(neighbours[node]), root, root == node)
        for node, root in component_ids.items()
    }
