"""Test incremental sync from lakes to typed tables. The malformed files are synthetic test data."""

from pathlib import Path

from tests.support import (
    to_multiset,
    write_test_files,
    run_sql,
    sql_of,
    get_file_stats,
    write_table,
)
from watchbook.plans import exchange
from watchbook.sources.feed_store import FeedStore


def delistings(**keys_by_day):
    return {
        f"radiation/2025-01-0{name[1]}.csv": "".join(
            ["h\n", *(f"{k},,,\n" for k in keys)]
        ).encode()
        for name, keys in keys_by_day.items()
    }


def test_sync_updates_root_without_affecting_other_lakes(spark, tmp_path):
    first_root = write_test_files(
        tmp_path / "first", delistings(d1="AAB", d2="CD", d3="E", d4=",", d5="F")
    )
    second_root = write_test_files(tmp_path / "second", delistings(d1="Z"))
    for root in (first_root, second_root):
        FeedStore(spark, tmp_path / "store").load_roots(root)

    store = FeedStore(spark, tmp_path / "store")
    write_test_files(
        first_root, delistings(d1="ABB", d2=['"D"', "C"], d4="G", d5=",", d6="H")
    )
    Path(first_root, "radiation/2025-01-03.csv").unlink()
    assert store.sync_roots(first_root).count() == 5
    assert set(to_multiset(store.changes_since(1).drop("feed"))) == {
        (0, "2025-01-01.csv", "changed", 3, 3, 1, 1),
        (0, "2025-01-02.csv", "changed", 2, 2, 0, 0),
        (0, "2025-01-03.csv", "removed", 1, 0, 0, 1),
        (0, "2025-01-04.csv", "changed", 0, 1, 1, 0),
        (0, "2025-01-05.csv", "changed", 1, 0, 0, 1),
        (0, "2025-01-06.csv", "added", 0, 1, 1, 0),
        (1, "2025-01-01.csv", "unchanged", 1, 1, 0, 0),
    }
    assert (
        "".join(sorted(row.cle_bdf for row in store.feed("radiation").collect()))
        == "ABBCDGHZ"
    )
    assert to_multiset(store.quarantine().select("file_name")) == {
        ("2025-01-05.csv",): 1
    }
    assert (store.sync_roots(second_root, first_root).count(), store.last_load()) == (
        0,
        2,
    )


def test_incremental_load_matches_full_load(spark, odd, odd_dir, tmp_path):
    current_file_keys = {file[:3] for file in odd["lake_files"]}
    previous_files = [
        file for file in odd["published_files"] if file[:3] in current_file_keys
    ]
    write_table(tmp_path / "lake_files.parquet", "lake_files", previous_files)
    exchange.ingest_lake(spark, tmp_path, tmp_path / "store")
    loaded_df = exchange.ingest_lake(spark, odd_dir, tmp_path / "store")
    assert to_multiset(loaded_df) == to_multiset(
        run_sql(sql_of("ingest_lake"), odd_dir)
    )


def test_sync_matches_full_load_and_is_idempotent(spark, odd_dir, tmp_path):
    report = to_multiset(exchange.sync_typed_store(spark, odd_dir, tmp_path))
    stats_before = get_file_stats(tmp_path)
    store = FeedStore(spark, tmp_path)
    assert to_multiset(store.rows()) == to_multiset(
        run_sql(sql_of("ingest_lake"), odd_dir)
    )
    rejected_df = store.quarantine().drop("content", "copy")
    assert to_multiset(rejected_df) == to_multiset(
        run_sql(sql_of("ingest_rejections"), odd_dir)
    )
    assert to_multiset(exchange.sync_typed_store(spark, odd_dir, tmp_path)) == report
    assert get_file_stats(tmp_path) == stats_before
