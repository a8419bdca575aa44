"""Test read consistency of folder and table sinks under successful, failed and concurrent writes."""

import pytest
from pyspark.errors import PySparkException

from tests.builders import column
from tripmart.sinks.folders import overwrite_folder
from tripmart.sinks.tables import TableOwnershipError, PartitionedTable, VersionedTable

ID_SCHEMA = {"id": "bigint"}
PARTITIONED_SCHEMA = {"id": "bigint", "part": "int"}


def create_failing_df(spark):
    return spark.range(100).selectExpr(
        "IF(id < 99, id, raise_error('late failure')) AS id"
    )


def test_overwrite_rejects_target_containing_its_input(spark, tmp_path):
    path = str(tmp_path / "some rows")
    written_df = overwrite_folder(spark.range(3), path)
    for target in (path, f"file://{path}/", str(tmp_path)):
        with pytest.raises(ValueError, match="read from there"):
            overwrite_folder(written_df, target)
    assert overwrite_folder(written_df, f"{path} again").count() == 3


def test_overwrite_replaces_failed_output_but_not_unrelated_files(spark, tmp_path):
    notes_path = tmp_path / "notes.txt"
    output_path = str(tmp_path / "output")
    notes_path.write_text("keep me")
    with pytest.raises(PySparkException, match="late failure"):
        overwrite_folder(create_failing_df(spark), output_path)
    assert overwrite_folder(spark.range(3), output_path).count() == 3
    for target in (tmp_path, notes_path):
        with pytest.raises(ValueError, match="notes.txt is not earlier output"):
            overwrite_folder(spark.range(3), str(target))
    assert notes_path.read_text() == "keep me"


class TestVersionedTable:
    @pytest.fixture
    def open_table(self, spark, tmp_path):
        return lambda: VersionedTable(
            spark, str(tmp_path / "it's here"), ID_SCHEMA, "numbers"
        )

    def test_replace_and_truncate_are_visible_in_catalog_and_after_reopen(
        self, spark, open_table
    ):
        table = open_table()
        table.register()
        assert spark.table("numbers").count() == 0
        table.replace(spark.range(2))
        table.replace(spark.range(5, 7), source="second")
        assert (
            column(spark.table("numbers"), "id")
            == column(open_table().read(), "id")
            == [5, 6]
        )
        assert open_table().notes == {"source": "second"}
        table.truncate()
        assert spark.table("numbers").count() == open_table().read().count() == 0

    def test_failed_write_preserves_existing_rows(self, spark, open_table):
        open_table().replace(spark.range(2))
        with pytest.raises(PySparkException, match="late failure"):
            open_table().replace(create_failing_df(spark))
        assert (
            column(spark.table("numbers"), "id")
            == column(open_table().read(), "id")
            == [0, 1]
        )

    def test_readers_see_previous_snapshot_until_publish(self, spark, open_table):
        table = open_table()
        table.replace(spark.range(2))
        snapshot_df, audit_counts = table.read(), []
        table.replace(
            spark.range(5),
            audit=lambda staged_df: audit_counts.extend(
                [staged_df.count(), spark.table("numbers").count()]
            ),
        )
        assert audit_counts == [5, 2]
        assert (snapshot_df.count(), table.read().count()) == (2, 5)

    def test_superseded_and_unpublished_folders_are_listed_as_unused(
        self, spark, open_table
    ):
        table = open_table()
        table.replace(spark.range(1))
        superseded = table.folder
        unpublished = table.write(spark.range(2))
        table.publish(f"{table.new_folder()}/part=1")
        assert set(table.unused_folders()) == {superseded, unpublished}

    def test_rejects_name_conflict_with_different_schema_or_unversioned_table(
        self, spark, tmp_path, open_table, monkeypatch
    ):
        open_table().truncate()
        spark.range(2).write.saveAsTable("plain_numbers", path=str(tmp_path / "plain"))
        for schema, table_name in [
            (PARTITIONED_SCHEMA, "numbers"),
            (ID_SCHEMA, "plain_numbers"),
        ]:
            with pytest.raises(TableOwnershipError):
                VersionedTable(
                    spark, str(tmp_path / "other"), schema, table_name
                ).truncate()
        monkeypatch.setattr(
            "tripmart.sinks.tables.has_persistent_catalog", lambda session: True
        )
        open_table().replace(spark.table("plain_numbers"))
        assert spark.table("numbers").count() == 2

    def test_stale_writer_cannot_overwrite_concurrent_commit(self, spark, open_table):
        stale_writer = open_table()
        concurrent_writer = open_table()
        concurrent_writer.replace(spark.range(1))
        with pytest.raises(FileExistsError):
            stale_writer.replace(spark.range(2))
        assert open_table().read().count() == 1


class TestPartitionedTable:
    @pytest.fixture
    def table(self, spark, tmp_path):
        table = PartitionedTable(
            spark, str(tmp_path), PARTITIONED_SCHEMA, divided_by="part"
        )
        table.replace(spark.range(6).selectExpr("id", "id % 3 AS part"))
        return table

    def test_modifies_only_affected_partitions(self, spark, table):
        untouched_files = table.read(["0"]).inputFiles()
        table.replace(spark.sql("SELECT 10 AS id, 1 AS part"))
        table.publish({"2": None})
        assert column(table.read(), "id") == [0, 3, 10]
        assert sorted(table.read(["0", "7"]).inputFiles()) == sorted(untouched_files)

    def test_folder_stays_in_use_until_last_partition_is_dropped(self, table):
        initial_folder = table.folders["0"].removesuffix("/part=0")
        table.publish({"1": None, "2": None})
        assert table.unused_folders() == []
        table.publish({"0": None})
        assert table.unused_folders() == [initial_folder]

    def test_failed_write_preserves_existing_rows(self, spark, table):
        with pytest.raises(PySparkException, match="late failure"):
            table.replace(create_failing_df(spark).selectExpr("id", "id % 3 AS part"))
        reopened = PartitionedTable(
            spark, table.root, PARTITIONED_SCHEMA, divided_by="part"
        )
        assert column(reopened.read(), "id") == list(range(6))
