"""Tests for stored tables, file storage and the scratch workspace."""

from types import SimpleNamespace

import pytest
from pyarrow import fs

from tests.support import to_multiset, read_file_tree, make_df, write_table
from watchbook import workspace
from watchbook.sources import storage, stored_table
from watchbook.sources.stored_table import StoredTable
from watchbook.sources.tables import Tables

PAIR_SCHEMA = "name string, n bigint"


def test_replace_and_append(spark, tmp_path):
    table = StoredTable(spark, tmp_path / "a table")
    with pytest.raises(FileNotFoundError):
        table.read()
    table.append(make_df(spark, PAIR_SCHEMA, [("old", 1)]))
    table.replace(table.read().selectExpr("name", "n + 1 AS n"))
    table.append(make_df(spark, PAIR_SCHEMA, [("new", 3)]))
    assert to_multiset(table.read()) == {("old", 2): 1, ("new", 3): 1}
    assert to_multiset(table.read_before(1)) == {("old", 1): 1}
    assert table.read_before(0) is None


def test_append_with_same_version_is_idempotent(spark, tmp_path):
    table = StoredTable(spark, tmp_path)
    table.append(make_df(spark, PAIR_SCHEMA, [("a", 1)]), number=4)
    replayed_df = table.append(
        make_df(spark, PAIR_SCHEMA, [("a", 1), ("b", 2)]), number=4
    )
    assert to_multiset(replayed_df) == to_multiset(table.read()) == {("a", 1): 1}


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = StoredTable(spark, tmp_path)
    stored_df = table.replace(make_df(spark, PAIR_SCHEMA, [("a", 1)]))
    with pytest.raises(Exception, match="lost"):
        table.replace(stored_df.selectExpr("name", "bigint(raise_error('lost')) AS n"))
    assert to_multiset(table.read()) == {("a", 1): 1}


def test_periodic_compaction_preserves_upserts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored_table, "_EDITIONS_PER_REWRITE", 2)
    table = StoredTable(spark, tmp_path, key=["name"])
    for version, name in enumerate("abab"):
        for _ in range(2):
            table.upsert(make_df(spark, PAIR_SCHEMA, [(name, version)]), version)
    assert to_multiset(table.read()) == {("a", 2): 1, ("b", 3): 1}
    assert to_multiset(table.read_before(3)) == {("a", 2): 1, ("b", 1): 1}


def test_only_unreferenced_versions_are_superseded(spark, tmp_path):
    table = StoredTable(spark, tmp_path)
    for name in "ab":
        table.append(make_df(spark, PAIR_SCHEMA, [(name, 1)]))
    table.compact()
    assert table.superseded() == [], "the last write may still be replayed"
    table.append(make_df(spark, PAIR_SCHEMA, [("c", 1)]))
    superseded_paths = tuple(table.superseded())
    assert (len(superseded_paths), table.read().count()) == (2, 3)
    assert not any(
        path.startswith(superseded_paths) for path in table.read().inputFiles()
    )


def test_upserted_table_is_readable_without_specifying_key(spark, tmp_path):
    for n in (1, 2):
        StoredTable(spark, tmp_path, key=["name"]).upsert(
            make_df(spark, PAIR_SCHEMA, [("a", n)])
        )
    assert to_multiset(StoredTable(spark, tmp_path).read()) == {("a", 2): 1}


def test_cluster_paths_resolve_against_default_filesystem(spark):
    session = spark.newSession()
    session.conf.set("fs.defaultFS", "hdfs://names:8020")
    for path in ("/lake/", "hdfs:///lake", "hdfs://names:8020/lake"):
        assert storage.qualify_path(session, path) == "hdfs://names:8020/lake"
    assert storage.qualify_path(session, "s3a://bucket/lake") == "s3a://bucket/lake"
    with pytest.raises(ValueError):
        storage.qualify_path(session, "lake")


def test_create_and_list_files_in_object_store(tmp_path, monkeypatch):
    fake_s3 = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem())
    monkeypatch.setitem(storage._filesystem_cache, "s3://bucket", (fake_s3, "bucket"))
    with storage.create_file("s3a://bucket/lake/feed/a #1?.csv") as sink:
        sink.write(b"text")
    assert read_file_tree(tmp_path) == {"bucket/lake/feed/a #1?.csv": b"text"}
    assert set(storage.list_folder("s3a://bucket/lake", True)) == {
        "feed",
        "feed/a #1?.csv",
    }


def test_empty_partitioned_table_preserves_schema(spark, tmp_path):
    stored_df = StoredTable(spark, tmp_path, partition_by=["name"]).replace(
        make_df(spark, PAIR_SCHEMA)
    )
    assert (stored_df.dtypes, stored_df.count()) == (
        [("name", "string"), ("n", "bigint")],
        0,
    )


def test_interrupted_file_write_preserves_original_content(tmp_path):
    (tmp_path / "day.csv").write_bytes(b"old")
    with pytest.raises(KeyError), storage.create_file(
        f"file://{tmp_path}/day.csv"
    ) as sink:
        sink.write(b"new")
        raise KeyError
    assert read_file_tree(tmp_path) == {"day.csv": b"old"}


def test_join_rejects_path_traversal():
    with pytest.raises(ValueError):
        storage.join("file:///lake", "radiation/../..", "day.csv")


def test_temp_folder_is_under_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in workspace.new_temp_folder(
        spark, "scratch"
    )


def test_temp_folder_on_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.new_temp_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context), "scratch"
        )


def test_require_reports_missing_tables_and_columns(spark, tmp_path):
    write_table(
        tmp_path / "radiation.parquet", "cle_bdf string, date_inscription string", []
    )
    with pytest.raises(
        ValueError, match="inscription is absent.*lacks date_inscription date"
    ):
        Tables(spark, tmp_path).require("inscription", "radiation")
