"""Tests for writing, reading and overwriting daily partitions. All malformed files are synthetic."""

import os
from unittest.mock import Mock

import pytest
from pyspark import TaskContext

from tests.odd_tables import EDGE_CASE_STRINGS
from tests.support import (
    HEADERS,
    to_multiset,
    day,
    read_file_tree,
    make_df,
    write_test_files,
    run_sql,
    sql_of,
    get_file_stats,
)
from watchbook.jobs import refile
from watchbook.jobs.audit import Audit
from watchbook.jobs.publish import publish_root
from watchbook.operators.feeds import stack_feeds
from watchbook.plans.index import all_queries
from watchbook.sources import day_writer, file_tasks
from watchbook.sources.lake import CsvLake, ParquetLake
from watchbook.sources.tables import Tables
from watchbook.workspace import materialize

FIRST = day("01-01")
SECOND = day("01-02")
THIRD = day("01-03")
parametrize_lake_formats = pytest.mark.parametrize("make_lake", [CsvLake, ParquetLake])


def stacked(spark, *rows):
    """Build a stacked-feed DataFrame from (feed, file date, key) tuples."""
    return make_df(spark, "reissued_rows", [(*row, *[None] * 6) for row in rows])


def test_write_days_produces_expected_csv_bytes(spark, tmp_path):
    df = stacked(
        spark, ("radiation", FIRST, ' a,"b" '), ("radiation", SECOND, "not asked for")
    )
    CsvLake(spark, tmp_path).write_days(df, [FIRST])
    assert read_file_tree(tmp_path) == {
        "consultation/2025-01-01.csv": HEADERS["consultation"],
        "inscription/2025-01-01.csv": HEADERS["inscription"],
        "radiation/2025-01-01.csv": HEADERS["radiation"] + b'" a,""b"" ",,,\r\n',
    }


@parametrize_lake_formats
def test_partition_round_trips_and_can_be_overwritten_with_fewer_rows(
    spark, tmp_path, make_lake
):
    lake = make_lake(spark, tmp_path / "a lake")
    keys = [*EDGE_CASE_STRINGS[1:], *["copy"] * 30]
    df = stacked(
        spark, ("inscription", SECOND, "A"), *[("radiation", FIRST, k) for k in keys]
    )
    manifest = lake.write_days(df, [FIRST, SECOND]).filter("size_bytes > 0")
    assert to_multiset(manifest.select("n_rows")) == {(0,): 4, (1,): 1, (len(keys),): 1}
    assert to_multiset(lake.read_stacked()) == to_multiset(df)

    lake.write_days(stacked(spark), [SECOND])
    assert lake.read_stacked().count() == len(keys)

    smaller_df = stacked(spark, ("radiation", FIRST, "B"))
    lake.write_days(smaller_df, [FIRST])
    assert to_multiset(lake.read_stacked()) == to_multiset(smaller_df)


def test_partition_over_a_million_rows_is_written_as_a_single_file(spark, tmp_path):
    def publish(name, n_rows):
        keys_df = spark.range(n_rows).selectExpr(
            "string(id) cle_bdf", f"DATE '{FIRST}' file_date"
        )
        lake = CsvLake(spark, tmp_path / name)
        manifest = lake.write_days(stack_feeds({"radiation": keys_df}), [FIRST])
        publish_root(spark, lake.root, tmp_path / "remote", [FIRST])
        return to_multiset(manifest)

    remote = CsvLake(spark, tmp_path / "remote")
    assert publish("large", 1_000_001) == to_multiset(remote.measure(FIRST))
    files = read_file_tree(tmp_path / "remote")
    assert (len(files), files[f"radiation/{FIRST}.csv"].count(b"\r\n")) == (
        3,
        1_000_002,
    )
    assert Audit.of_roots(spark, remote.root).passed()
    publish("small", 10)
    assert remote.read("radiation").count() == 10


@pytest.mark.parametrize("failing_attempts", [1, 99])
def test_interrupted_write_is_atomic_per_file(
    spark, tmp_path, monkeypatch, failing_attempts
):
    def write_version(root, key_prefix):
        keys = [f"{key_prefix}{n}" for n in range(50)]
        df = stacked(spark, *[(feed, FIRST, key) for feed in HEADERS for key in keys])
        CsvLake(spark, tmp_path / root).write_days(df, [FIRST, SECOND])
        return read_file_tree(tmp_path / root)

    old_files = write_version("lake", "old")
    new_files = write_version("model", "new")
    original_write = file_tasks.write_day_files

    def inject_failure(batches):
        for batch in batches:
            yield batch[:10]
            if TaskContext.get().attemptNumber() < failing_attempts:
                raise OSError("lost")
            yield batch[10:]

    monkeypatch.setattr(
        file_tasks,
        "write_day_files",
        lambda batches, **kwargs: original_write(inject_failure(batches), **kwargs),
    )
    if failing_attempts == 1:
        assert write_version("lake", "new") == new_files
    else:
        with pytest.raises(Exception, match="lost"):
            write_version("lake", "new")
        actual_files = read_file_tree(tmp_path / "lake")
        assert (
            actual_files.keys() == old_files.keys()
            and old_files != actual_files != new_files
        )
        assert all(
            content in (old_files[name], new_files[name])
            for name, content in actual_files.items()
        )


def test_status_column_header_is_configurable(spark, tmp_path):
    CsvLake(spark, tmp_path, status_heading="situation").write_days(
        stacked(spark), [FIRST]
    )
    assert read_file_tree(tmp_path)["inscription/2025-01-01.csv"].startswith(
        b"cle_bdf,situation,type"
    )
    assert Audit.of_roots(spark, tmp_path, status_heading="situation").passed()


def test_dated_files_are_scanned_and_audited_regardless_of_suffix(spark, tmp_path):
    names = ("2025-01-01.csv", "2025-01-01.part-00001.csv", "2025-01-02.part-00001.csv")
    write_test_files(
        tmp_path,
        {f"radiation/{name}": HEADERS["radiation"] + b"A,,,\r\n" for name in names},
    )
    assert CsvLake(spark, tmp_path).read("radiation").count() == 3
    findings_df = Audit.of_roots(spark, tmp_path).findings()
    assert ("duplicate_date", 2) in to_multiset(findings_df.select("kind", "n"))


@parametrize_lake_formats
def test_history_prunes_later_partitions(spark, tmp_path, make_lake):
    lake = make_lake(spark, tmp_path)
    assert lake.history("radiation", SECOND).count() == 0
    lake.write(stacked(spark, ("radiation", FIRST, "A"), ("radiation", SECOND, "B")))
    later_files = [name for name in read_file_tree(tmp_path) if f"{SECOND}" in name]
    write_test_files(tmp_path, dict.fromkeys(later_files, b"\xff broken"))
    history_df = lake.history("radiation", SECOND)
    with pytest.raises(Exception, match=str(SECOND)):
        lake.history("radiation", THIRD).collect()
    assert to_multiset(history_df) == {("A", None, None, None, FIRST): 1}


def test_history_reads_only_new_and_changed_files(spark, tmp_path):
    def write_file(day_offset, key):
        write_test_files(
            tmp_path,
            {f"radiation/{day('01-01', day_offset)}.csv": b"header\n" + key + b",,,\n"},
        )

    def read_history_keys():
        history_df = CsvLake(spark, tmp_path).history("radiation", day("02-01"))
        return sorted(row.cle_bdf for row in history_df.collect())

    for day_offset, key in enumerate([b"A", b"B", b"C"]):
        write_file(day_offset, key)
    assert read_history_keys() == ["A", "B", "C"]

    # Corrupt the first file so a re-read would fail; keep its size and mtime so it looks unchanged.
    original_stat = (tmp_path / f"radiation/{FIRST}.csv").stat()
    write_file(0, b"\xff")
    os.utime(
        tmp_path / f"radiation/{FIRST}.csv",
        ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns),
    )
    write_file(1, b"b")
    (tmp_path / f"radiation/{THIRD}.csv").unlink()
    write_file(3, b"D")
    assert read_history_keys() == ["A", "D", "b"]


def test_strict_scan_rejects_invalid_file_names_and_wrong_field_counts(spark, tmp_path):
    malformed_files = {
        "inscription/notes.csv": b"",
        "radiation/2025-01-01.csv": b"header\nA,,\n",
    }
    lake = CsvLake(
        spark,
        write_test_files(
            tmp_path, {**malformed_files, "consultation/2025-01-01.csv": b""}
        ),
    )
    assert lake.read("consultation").count() == 0
    with pytest.raises(ValueError, match="notes.csv"):
        lake.read("inscription")
    with pytest.raises(Exception, match="wrong_width in record 1"):
        lake.read("radiation").count()


def test_export_is_idempotent(spark, tmp_path):
    rows = [
        (key, None, None, None, file_date)
        for key in "CAB"
        for file_date in (FIRST, THIRD)
    ]
    refile.export_feeds(
        CsvLake(spark, tmp_path), {"radiation": make_df(spark, "radiation", rows)}
    )
    files_before = read_file_tree(tmp_path)
    reordered_feeds = {"radiation": make_df(spark, "radiation", rows[::-1])}
    refile.export_feeds(CsvLake(spark, tmp_path), reordered_feeds)
    assert len(files_before) == 9
    assert read_file_tree(tmp_path) == files_before


@pytest.mark.parametrize(
    ("copies", "shuffles"),
    [((2, 0), 1), ((30_000, 30_000), 1), ((60_000, 2), 3), ((60_000, 60_000), 2)],
)
def test_export_splits_only_large_partitions_and_writes_identical_bytes(
    spark, tmp_path, monkeypatch, capsys, copies, shuffles
):
    rows = [
        (key, None, None, None, file_date)
        for file_date, n_copies in zip((FIRST, THIRD), copies)
        for key in (None, *EDGE_CASE_STRINGS, *["copy"] * n_copies)
    ]
    feeds = {"radiation": make_df(spark, "radiation", rows)}
    reference_lake = CsvLake(spark, tmp_path / "model")
    manifest = to_multiset(
        reference_lake.write_days(stack_feeds(feeds), [FIRST, SECOND, THIRD])
    )

    monkeypatch.setattr(
        day_writer, "materialize", materialize_spy := Mock(wraps=materialize)
    )
    assert (
        to_multiset(refile.export_feeds(CsvLake(spark, tmp_path / "lake"), feeds))
        == manifest
    )
    assert read_file_tree(tmp_path / "lake") == read_file_tree(tmp_path / "model")
    materialize_spy.call_args.args[0].select("*").explain()
    assert capsys.readouterr().out.count("- Exchange ") == shuffles


def test_empty_export_writes_no_files(spark, tmp_path):
    feeds = {"radiation": make_df(spark, "radiation")}
    assert refile.export_feeds(CsvLake(spark, tmp_path), feeds).count() == 0
    assert read_file_tree(tmp_path) == {}


def test_add_days_does_not_overwrite_existing_partitions(spark, tmp_path):
    lake = ParquetLake(spark, tmp_path)
    lake.write(
        stacked(
            spark, ("radiation", SECOND, "old"), *[(f, FIRST, "old") for f in HEADERS]
        )
    )
    incoming_df = stacked(
        spark,
        *[("inscription", file_date, "new") for file_date in (FIRST, SECOND, THIRD)]
        * 2,
    )
    stats_before = get_file_stats(tmp_path)

    report = refile.add_days(lake, incoming_df)
    stats_after = get_file_stats(tmp_path)
    assert set(to_multiset(report)) == {
        (FIRST, "skipped", 1, 1, 1),
        (SECOND, "partial", 0, 0, 1),
        (THIRD, "written", 0, 2, 0),
    }
    assert stats_before.items() < stats_after.items()
    added_files = [
        name for name in stats_after.keys() - stats_before if name.endswith(".parquet")
    ]
    assert len(added_files) == 3 and all(
        f"file_date={THIRD}" in name for name in added_files
    )

    assert (THIRD, "skipped", 0, 2, 0) in to_multiset(
        refile.add_days(lake, incoming_df)
    )
    assert get_file_stats(tmp_path) == stats_after


def test_replace_days_keeps_empty_partitions_and_leaves_other_days_unchanged(
    spark, tmp_path
):
    lake = ParquetLake(spark, tmp_path)
    lake.write(
        stacked(spark, ("radiation", FIRST, "old"), ("radiation", SECOND, "old"))
    )
    stats_before = get_file_stats(tmp_path)
    incoming_df = stacked(spark, ("inscription", SECOND, "new"))

    assert ("radiation", SECOND, True, 1, 0, 0) in to_multiset(
        refile.replace_days(lake, incoming_df)
    )
    assert lake.filed() == {FIRST: ["radiation"], SECOND: list(HEADERS)}
    first_run_rows = to_multiset(lake.read_stacked())
    refile.replace_days(lake, incoming_df)
    assert to_multiset(lake.read_stacked()) == first_run_rows
    written_files = dict(get_file_stats(tmp_path).items() - stats_before.items())
    assert not any(f"{FIRST}" in name or name in stats_before for name in written_files)


@pytest.mark.parametrize(
    "name", ["overwrite_days", "write_days_guarded", "regenerate_day"]
)
def test_recovers_from_interrupted_initial_load(spark, odd_dir, tmp_path, name):
    lake = ParquetLake(spark, tmp_path)
    df = stack_feeds(Tables(spark, odd_dir).feeds())
    lake.write(df.filter("feed != 'radiation' AND month(file_date) = 9"))
    with pytest.raises(Exception, match="power cut"):
        lake.write(
            df.filter("feed != 'radiation' OR boolean(raise_error('power cut'))")
        )
    result_df = all_queries()[name](spark, odd_dir, out=tmp_path)
    assert to_multiset(result_df) == to_multiset(run_sql(sql_of(name), odd_dir))
