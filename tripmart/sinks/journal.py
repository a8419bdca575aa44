"""A durable commit log, stored as versioned JSON files alongside the data."""

import json
from typing import Any

from pyspark.sql import SparkSession

from tripmart import files


class CommitLog:
    """An append-only log of atomic commits. The latest entry holds the current state.

    An instance sees only the state loaded when it was opened and its own commits. If a concurrent
    writer commits first, :meth:`record` raises ``FileExistsError`` to prevent a lost update.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder
        entries = [
            name
            for name in files.list_child_names(spark, folder)
            if name.endswith(".json")
        ]
        self.version = int(entries[-1].removesuffix(".json")) if entries else 0
        self.state: dict[str, Any] = {}
        if entries:
            self.state = json.loads(files.read_text(spark, self._path(self.version)))

    def _path(self, version: int) -> str:
        return f"{self._folder}/{version:012d}.json"

    def record(self, **state: Any) -> None:
        """Commit ``state`` as the next version."""
        files.create_text_file(
            self._spark, self._path(self.version + 1), json.dumps(state)
        )
        self.version += 1
        self.state = state
