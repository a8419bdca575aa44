"""Parquet tables with atomic commits, so readers never see a partial write.

Spark's overwrite mode clears a folder before writing, so a failed job loses the existing data.
These tables stage data in a new folder, then publish it by recording that folder in the commit
log. Files left by an aborted job are not referenced by any commit and are never read. Superseded
folders are retained for in-flight queries.
"""

import json
import uuid
from collections.abc import Callable, Collection, Iterable, Mapping
from threading import Lock
from typing import Any

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from tripmart import files
from tripmart.schemas import Columns, conform_to_schema, to_ddl
from tripmart.sinks.journal import CommitLog

# Prevents concurrent dataset loads from racing to create the same database.
_CATALOG_LOCK = Lock()


class TableOwnershipError(ValueError):
    """Raised when the requested catalog name is already used by an unrelated table."""


def has_persistent_catalog(spark: SparkSession) -> bool:
    """Return whether tables registered in this session's catalog are visible to other sessions."""
    return spark.conf.get("spark.sql.catalogImplementation") != "in-memory"


class _CommitLogTable:
    """Base class for tables with a root folder, a declared schema and a commit log."""

    def __init__(self, spark: SparkSession, root: str, columns: Columns) -> None:
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        self.columns = columns
        self._journal = CommitLog(spark, f"{self.root}/_journal")

    @property
    def version(self) -> int:
        """The current table version, equal to the number of commits."""
        return self._journal.version

    @property
    def notes(self) -> dict[str, Any]:
        """Metadata stored with the latest commit, such as load progress."""
        return self._journal.state.get("notes", {})

    def new_folder(self) -> str:
        """Return a unique staging path, which is invisible to readers until published."""
        return f"{self.root}/write_id=w{uuid.uuid4().hex}"

    def _folders_besides(self, active_folders: Iterable[str]) -> list[str]:
        in_use = {self._relative(folder).split("/")[0] for folder in active_folders}
        all_folders = files.list_partition_folders(
            self.spark, self.root, "write_id"
        ).values()
        return [
            folder for folder in all_folders if self._relative(folder) not in in_use
        ]

    def _relative(self, folder: str) -> str:
        return folder.removeprefix(f"{self.root}/")

    def _reader(self) -> DataFrameReader:
        return self.spark.read.schema(to_ddl(self.columns))

    def _no_rows(self) -> DataFrame:
        return conform_to_schema(self.spark.range(0).limit(0), self.columns)


class VersionedTable(_CommitLogTable):
    """A table that is fully replaced by each commit. Registered in the catalog if ``name`` is set."""

    def __init__(
        self, spark: SparkSession, root: str, columns: Columns, name: str | None = None
    ) -> None:
        super().__init__(spark, root, columns)
        self.name = name

    @property
    def folder(self) -> str | None:
        """The folder of the current snapshot, or ``None`` before the first commit."""
        return f"{self.root}/{self._journal.state['folder']}" if self.version else None

    def read(self) -> DataFrame:
        """Read the current snapshot."""
        return self._reader().parquet(self.folder) if self.folder else self._no_rows()

    def unused_folders(self) -> list[str]:
        """List superseded and uncommitted folders, safe to delete once no query or load is running."""
        return self._folders_besides([self.folder] if self.folder else [])

    def register(self) -> None:
        """Register the table in the catalog, publishing an empty snapshot if it has no commits."""
        if self.folder:
            self._require_own_entry()
            self._point_catalog()
        else:
            self.truncate()

    def _require_own_entry(self) -> None:
        """Raise if the existing catalog entry has different columns or a location outside the root.

        With an in-memory catalog, one versioned table may take over the name of another.
        """
        if not self.spark.catalog.tableExists(self.name):
            return
        (metadata_json,) = self.spark.sql(
            f"DESCRIBE EXTENDED {self.name} AS JSON"
        ).first()
        metadata = json.loads(metadata_json)
        location = metadata.get("location", "").replace(":///", ":/", 1)
        is_under_root = location.startswith(f"{self.root}/")
        is_replaceable = "/write_id=w" in location and not has_persistent_catalog(
            self.spark
        )
        column_names = [
            column["name"].upper() for column in metadata.get("columns", [])
        ]
        if not (is_under_root or is_replaceable) or column_names != [
            name.upper() for name in self.columns
        ]:
            raise TableOwnershipError(
                f"{self.name} already names another table, at {location or 'no location'}."
                " Choose another database, or drop that table."
            )

    def _point_catalog(self) -> None:
        location = self.folder.replace("\\", "\\\\").replace("'", "\\'")
        table_ddl = f"({to_ddl(self.columns)}) USING parquet LOCATION '{location}'"
        with _CATALOG_LOCK:
            if self.spark.catalog.tableExists(self.name):
                self.spark.sql(f"ALTER TABLE {self.name} SET LOCATION '{location}'")
                return
            if database := self.name.rpartition(".")[0]:
                self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
            self.spark.sql(f"CREATE TABLE {self.name} {table_ddl}")

    def publish(self, folder: str, **notes: Any) -> None:
        """Commit ``folder`` as the current snapshot. It must be at or under a :meth:`new_folder`."""
        if self.name:
            self._require_own_entry()
        files.make_folder(self.spark, folder)
        self._journal.record(folder=self._relative(folder), notes=notes)
        if self.name:
            self._point_catalog()

    def write(self, df: DataFrame) -> str:
        """Write ``df`` without publishing it, and return the staging folder."""
        folder = self.new_folder()
        conform_to_schema(df, self.columns).write.parquet(folder)
        return folder

    def replace(
        self,
        df: DataFrame,
        audit: Callable[[DataFrame], None] | None = None,
        **notes: Any,
    ) -> None:
        """Overwrite the table using write-audit-publish. ``audit`` can raise to abort the commit."""
        folder = self.write(df)
        if audit:
            audit(self._reader().parquet(folder))
        self.publish(folder, **notes)

    def truncate(self) -> None:
        """Remove all rows, preserving the schema."""
        self.publish(self.new_folder())


class PartitionedTable(_CommitLogTable):
    """A table partitioned by a non-null column, with atomic overwrite of one or more partitions.

    Partitions are identified by their value as a string.
    """

    def __init__(
        self, spark: SparkSession, root: str, columns: Columns, divided_by: str
    ) -> None:
        super().__init__(spark, root, columns)
        self.divided_by = divided_by

    @property
    def folders(self) -> dict[str, str]:
        """A mapping from each partition value to its current folder."""
        relative_paths = self._journal.state.get("folders", {})
        return {
            value: f"{self.root}/{folder}" for value, folder in relative_paths.items()
        }

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the given partitions of the current snapshot, or all partitions by default."""
        current_folders = self.folders
        selected_partitions = (
            current_folders
            if partitions is None
            else current_folders.keys() & partitions
        )
        return self.scan(
            [current_folders[value] for value in sorted(selected_partitions)]
        )

    def scan(self, folders: Collection[str]) -> DataFrame:
        """Read the given partition folders, whether or not they have been published."""
        if not folders:
            return self._no_rows()
        return (
            self._reader()
            .option("basePath", self.root)
            .parquet(*folders)
            .select(*self.columns)
        )

    def unused_folders(self) -> list[str]:
        """List folders with no active partition, safe to delete once no query or load is running."""
        return self._folders_besides(self.folders.values())

    def publish(self, folders: Mapping[str, str | None], **notes: Any) -> None:
        """Atomically commit new folders for the given partitions. ``None`` drops a partition."""
        merged_folders = {**self.folders, **folders}
        relative_paths = {
            value: self._relative(folder)
            for value, folder in merged_folders.items()
            if folder
        }
        self._journal.record(folders=relative_paths, notes=notes)

    def write_partition(self, df: DataFrame, partition_value: str) -> str:
        """Write a single partition without publishing it, and return the staging folder."""
        folder = f"{self.new_folder()}/{self.divided_by}={partition_value}"
        conform_to_schema(df, self.columns).drop(self.divided_by).write.parquet(folder)
        return folder

    def write(self, df: DataFrame) -> dict[str, str]:
        """Write ``df`` without publishing it, and return the staging folder of each partition."""
        folder = self.new_folder()
        conform_to_schema(df, self.columns).write.parquet(
            folder, partitionBy=self.divided_by
        )
        return files.list_partition_folders(self.spark, folder, self.divided_by)

    def replace(self, df: DataFrame, **notes: Any) -> None:
        """Overwrite the partitions present in ``df``, leaving other partitions' files untouched."""
        self.publish(self.write(df), **notes)
