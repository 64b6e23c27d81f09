"""Tests for auditing, loading, repairing and uploading lakes. All corrupt data is synthetic."""

import hashlib
from collections import Counter
from datetime import datetime

import pytest

from tests.day_by_day import watch_date_for_promotion
from tests.support import (
    HEADERS,
    to_multiset,
    day,
    read_file_tree,
    make_df,
    write_test_files,
)
from watchbook.jobs import publish, validate
from watchbook.jobs.audit import Audit
from watchbook.jobs.repair import repair_lakes, repair_root
from watchbook.operators import catalog
from watchbook.operators.audit import build_duplicate_report
from watchbook.sources import raw_files, storage
from watchbook.sources.feed_store import FeedStore, RejectedFileError
from watchbook.sources.tables import Tables

LOOKUP_HEADER = HEADERS["consultation"]
LOOKUP_RECORD = b"AAAAAAAA00001,2025-01-01,NON_INSCRIT,,\r\n"
MALFORMED_FILES = {
    "consultation/2025-01-01.csv": LOOKUP_HEADER + LOOKUP_RECORD * 2,
    "consultation/2025-01-01 copy:[é].csv": LOOKUP_HEADER + LOOKUP_RECORD * 2,
    "consultation/2025-01-02.csv": b"",
    "consultation/2025-01-03.csv": LOOKUP_HEADER + b"\xc9,,,,\r\n",
    "consultation/2025-01-04.csv": b"\xef\xbb\xbf" + LOOKUP_HEADER + LOOKUP_RECORD,
    "consultation/2025-01-05.csv": LOOKUP_HEADER
    + b'A,\r\n\r\nA,,,,,x\r\n"A,\r\nB",,,,\r\n',
    "consultation/2025-01-07.csv": LOOKUP_HEADER + LOOKUP_RECORD,
    "consultation/.notes.csv": b"anything",
    "consultation/_tmp.csv": b"anything",
    "consultation/readme.txt.gz": b"anything",
    "consultation/old/2025-01-06.csv": LOOKUP_HEADER,
    "radiation/2025-01-01.csv": HEADERS["radiation"],
    "radiation/2025-01-31.csv": HEADERS["radiation"],
}


@pytest.fixture
def damaged(tmp_path):
    return write_test_files(tmp_path / "damaged", MALFORMED_FILES)


def make_files_df(spark, contents):
    """Build a lake_files DataFrame for one lake, with increasing modification times."""
    rows = [
        (0, *path.rsplit("/", 1), datetime(2025, 1, 1, minute=i), content)
        for i, (path, content) in enumerate(contents.items())
    ]
    return make_df(spark, "lake_files", rows)


def test_audit_reports_expected_findings_for_malformed_lake(spark, damaged):
    audit = Audit.of_roots(spark, damaged)
    assert set(to_multiset(audit.findings().drop("lake_id"))) == {
        ("consultation", "bad_name", ".notes.csv", None, None),
        ("consultation", "bad_name", "_tmp.csv", None, None),
        ("consultation", "unreadable", "2025-01-02.csv", day("01-02"), None),
        ("consultation", "unreadable", "2025-01-03.csv", day("01-03"), None),
        ("consultation", "header_mismatch", "2025-01-04.csv", day("01-04"), None),
        ("consultation", "ragged_rows", "2025-01-05.csv", day("01-05"), 3),
        ("consultation", "duplicate_date", None, day("01-01"), 2),
        ("consultation", "missing_days", None, day("01-02"), 3),
        ("inscription", "missing_folder", None, None, None),
        ("radiation", "missing_days", None, day("01-02"), 29),
    }
    assert to_multiset(audit.verdict()) == {(0, 7, 10, 10, 2, False): 1}
    digest = hashlib.md5(LOOKUP_HEADER + LOOKUP_RECORD * 2).hexdigest()
    assert set(
        to_multiset(audit.evidence().select("file_name", "detail", "byte_offset"))
    ) == {
        ("2025-01-01.csv", digest, None),
        ("2025-01-01 copy:[é].csv", digest, None),
        ("2025-01-02.csv", "zero_bytes", None),
        ("2025-01-03.csv", "invalid_utf8", len(LOOKUP_HEADER)),
        (
            "2025-01-04.csv",
            "\N{ZERO WIDTH NO-BREAK SPACE}" + LOOKUP_HEADER.decode().strip(),
            None,
        ),
    }


def test_empty_folders_pass_validation_and_missing_root_fails(spark, tmp_path):
    for feed in HEADERS:
        (tmp_path / "empty" / feed).mkdir(parents=True)
    roots = tmp_path / "empty", tmp_path / "absent"
    expected_verdicts = {(0, 0, 0, 0, 0, True), (1, 0, 0, 3, 0, False)}
    assert (
        set(to_multiset(Audit.of_roots(spark, *roots).verdict())) == expected_verdicts
    )
    checks = to_multiset(validate.validate_roots(spark, *roots).verdicts)
    assert len(checks) == 24
    assert [check for check in checks if not check[-1]] == [(1, "structure", 3, False)]


def test_file_deleted_after_listing_is_unreadable(spark, tmp_path):
    write_test_files(tmp_path / "lake", {"radiation/2025-01-01.csv": b"a"})
    listing_df = raw_files.list_lakes(spark, [tmp_path / "lake"]).files
    files_df = raw_files.read_lakes(spark, [tmp_path / "lake"]).files
    (tmp_path / "lake/radiation/2025-01-01.csv").unlink()
    assert to_multiset(files_df.select("content")) == {(None,): 1}
    assert to_multiset(
        raw_files.copy_files(listing_df, tmp_path / "copy").select("md5")
    ) == {(None,): 1}
    assert read_file_tree(tmp_path) == {}


def test_reload_ingests_only_corrected_files(spark, damaged, tmp_path):
    store = FeedStore(spark, tmp_path / "store")
    with pytest.raises(RejectedFileError):
        store.load_roots(damaged, strict=True)
    assert store.last_load() is None

    store.load_roots(damaged)
    assert (store.feed("consultation").count(), store.feed("radiation").count()) == (
        6,
        0,
    )
    write_test_files(
        damaged, {"consultation/2025-01-02.csv": LOOKUP_HEADER + LOOKUP_RECORD}
    )
    store.load_roots(damaged)
    assert store.rows().count() == 7
    quarantined = to_multiset(store.quarantine().select("file_name", "reason", "copy"))
    copies = Counter(
        (*row[:2], storage.open_file(row[2]).read()) for row in quarantined.elements()
    )
    assert copies == Counter(
        (name, reason, MALFORMED_FILES[f"consultation/{name}"])
        for name, reason in [
            (".notes.csv", "bad_name"),
            ("_tmp.csv", "bad_name"),
            ("2025-01-03.csv", "unreadable"),
            ("2025-01-05.csv", "wrong_width"),
        ]
    )


def test_each_row_is_either_clean_or_quarantined_exactly_once(spark, odd_dir, tmp_path):
    feeds = Tables(spark, odd_dir).feeds()
    quarantine = validate.Quarantine(spark, tmp_path)
    for _ in range(2):
        quarantine.split(feeds)
    for feed, feed_df in feeds.items():
        quarantined_df = (
            quarantine.held_back().filter(f"feed = '{feed}'").select(*feed_df.columns)
        )
        assert to_multiset(quarantine.clean(feed)) + to_multiset(
            quarantined_df
        ) == to_multiset(feed_df)
    null_key_df = quarantine.held_back().filter(
        "feed = 'radiation' AND cle_bdf IS NULL"
    )
    assert all({"R5", "R6"} <= set(row.broken_rules) for row in null_key_df.collect())


def test_upload_copies_files_exactly_and_deletes_nothing(spark, damaged, tmp_path):
    remote_files = {
        "consultation/2025-01-01.csv": b"stale",
        "radiation/2020-01-01.csv": b"only here",
    }
    destination = write_test_files(tmp_path / "remote", remote_files)
    upload = publish.publish_root(spark, damaged, destination)
    assert read_file_tree(destination) == remote_files | MALFORMED_FILES
    assert to_multiset(upload.manifest.select("action")) == {
        ("replaced",): 1,
        ("added",): len(MALFORMED_FILES) - 1,
    }
    publish.publish_root(spark, damaged, destination)
    assert read_file_tree(destination) == remote_files | MALFORMED_FILES


def test_upload_requires_source_and_copies_selected_days_to_new_destination(
    spark, damaged, tmp_path
):
    with pytest.raises(FileNotFoundError):
        publish.publish_root(spark, tmp_path / "absent", tmp_path / "new")
    publish.publish_root(spark, damaged, tmp_path / "new", [day("01-01")])
    assert set(read_file_tree(tmp_path / "new")) == {
        path for path in MALFORMED_FILES if "2025-01-01" in path
    }


def test_upload_to_table_can_be_rerun(spark, tmp_path):
    files_df = make_files_df(
        spark, {"radiation/2025-01-01.csv": b"", "radiation/2025-01-02.csv": None}
    )
    store = publish.RemoteStore(spark, tmp_path)
    assert store.upload(files_df, [day("01-03")]).manifest.count() == 0
    for action in ("added", "replaced"):
        upload = store.upload(files_df)
        assert to_multiset(upload.manifest.select("action", "size_bytes")) == {
            (action, 0): 1
        }
        assert to_multiset(upload.unreadable) == {(0, "radiation", "2025-01-02.csv"): 1}


def test_quality_gate_reports_each_rejected_lake(spark, odd_dir, tmp_path):
    tables = Tables(spark, odd_dir)
    store = publish.RemoteStore(spark, tmp_path, tables["published_files"])
    lake_dfs = tables["lake_files"], tables["lake_folders"]
    report = to_multiset(store.upload_sound_lakes(*lake_dfs))
    stored_files = to_multiset(store.files())
    rejected_lake_ids = {
        (lake_id,) for lake_id, *outcome in report if outcome[:2] != [True, True]
    }
    assert (
        set(to_multiset(store.held_back.read().select("lake_id"))) == rejected_lake_ids
    )
    assert (
        to_multiset(store.upload_sound_lakes(*lake_dfs)),
        to_multiset(store.files()),
    ) == (report, stored_files)


def test_repair_produces_expected_files_and_actions(spark, tmp_path):
    inscription_header = HEADERS["inscription"]
    radiation_header = HEADERS["radiation"]
    watch_record = b"AAAAAAAA00001,SURVEILLANCE,PAIEMENT,2025-01-01,\r\n"
    reordered_header = (
        "STATUT;agence; cle_bdf;date_inscription;date_surveillance;date_consultation\n"
    )
    malformed_files = {
        "consultation/2025-01-01.csv": (LOOKUP_HEADER + LOOKUP_RECORD)
        .decode()
        .encode("utf-16"),
        "consultation/2025-01-02.csv": (
            reordered_header + "É,1;Lyon;A;;;2025-01-02\n"
        ).encode("latin-1"),
        "consultation/2025-01-03.csv": LOOKUP_RECORD + b"\r\ncut,short\r\nB,,,,,\r\n",
        "consultation/2025-01-04.csv": LOOKUP_HEADER,
        "consultation/2025-01-04_v2.csv": LOOKUP_HEADER + LOOKUP_RECORD,
        "consultation/2025-01-05.csv": LOOKUP_HEADER + LOOKUP_RECORD,
        "consultation/2025-01-05_copy.csv": LOOKUP_HEADER + LOOKUP_RECORD,
        "consultation/notes.csv": b"anything",
        "inscription/2025-02-03.csv": inscription_header + watch_record,
        "inscription/2025-02-04.csv": None,
        "inscription/2025-02-05.csv": inscription_header,
        "radiation/2025-02-26.csv": radiation_header,
        "radiation/2025-02-28.csv": b"\xef\xbb\xbf" + radiation_header,
    }
    repair = repair_lakes(
        make_files_df(spark, malformed_files), make_df(spark, "lake_folders"), tmp_path
    )

    assert {
        f"{row.folder}/{row.file_name}": row.content for row in repair.files.collect()
    } == {
        "consultation/2025-01-01.csv": LOOKUP_HEADER + LOOKUP_RECORD,
        "consultation/2025-01-02.csv": LOOKUP_HEADER
        + 'A,2025-01-02,"É,1",,\r\n'.encode(),
        "consultation/2025-01-03.csv": LOOKUP_HEADER + LOOKUP_RECORD + b"B,,,,\r\n",
        "consultation/2025-01-04_v2.csv": LOOKUP_HEADER + LOOKUP_RECORD,
        "consultation/2025-01-05.csv": LOOKUP_HEADER + LOOKUP_RECORD,
        "inscription/2025-02-03.csv": inscription_header + watch_record,
        "inscription/2025-02-04.csv": inscription_header
        + b"AAAAAAAA00001,INSCRIT,PAIEMENT,2025-01-01,2025-02-04\r\n",
        "inscription/2025-02-05.csv": inscription_header,
        "radiation/2025-02-26.csv": radiation_header,
        "radiation/2025-02-27.csv": radiation_header
        + b"AAAAAAAA00001,2025-02-04,2025-02-27,PAIEMENT\r\n",
        "radiation/2025-02-28.csv": radiation_header,
    }
    expected_action_counts = {
        "mended": 4,
        "superseded": 2,
        "quarantined": 2,
        "regenerated": 2,
    }
    action_rows = repair.actions.collect()
    assert (
        Counter(row.action for row in action_rows if row.lake_passes)
        == expected_action_counts
    )
    assert sum(row.n_rows_lost or 0 for row in action_rows) == 1


def test_root_repair_matches_table_repair_with_small_task_size(
    spark, tmp_path, monkeypatch
):
    due_date = day("02-04")
    watch_records = [
        f"K{n},SURVEILLANCE,PAIEMENT,{watch_date_for_promotion(f'K{n}', due_date)},\r\n"
        for n in range(30)
    ]
    malformed_files = MALFORMED_FILES | {
        "inscription/2025-02-03.csv": HEADERS["inscription"]
        + "".join(watch_records).encode(),
        "inscription/2025-02-05.csv": HEADERS["inscription"],
    }
    lake_dfs = make_files_df(spark, malformed_files), make_df(spark, "lake_folders")
    table_repair = repair_lakes(*lake_dfs, tmp_path / "tables")
    monkeypatch.setattr(raw_files, "BYTES_PER_TASK", 256)
    actions_df = repair_root(
        spark, write_test_files(tmp_path / "lake", malformed_files), tmp_path / "out"
    )

    def collect_contents_by_path(files_df):
        return {
            f"{row.folder}/{row.file_name}": row.content for row in files_df.collect()
        }

    def to_sorted_lines(contents):
        return {
            path: sorted(content.splitlines(True)) for path, content in contents.items()
        }

    repaired_lines = to_sorted_lines(read_file_tree(tmp_path / "out/lake"))
    assert repaired_lines == to_sorted_lines(
        collect_contents_by_path(table_repair.files)
    )
    assert len(repaired_lines["inscription/2025-02-04.csv"]) == 31
    assert read_file_tree(tmp_path / "out/quarantine") == collect_contents_by_path(
        table_repair.quarantine
    )
    assert to_multiset(actions_df.select(*table_repair.actions.columns)) == to_multiset(
        table_repair.actions
    )


def test_duplicate_report_collects_members_only_for_top_groups(spark, capsys):
    file_stats = [
        (0, "radiation", day("01-01", copy_index // 2), f"{n_rows}-{group:03d}", n_rows)
        for n_rows in (0, 5)
        for group in range(60)
        for copy_index in range(3)
    ]
    schema = "lake_id bigint, feed string, file_date date, md5 string, n_rows bigint"
    report_df = build_duplicate_report(make_df(spark, schema, file_stats))
    report_df.explain()
    plan = capsys.readouterr().out
    assert plan.rindex("collect_list") < plan.index("WindowGroupLimit")
    report_rows = sorted(report_df.collect())
    assert [row.md5 for row in report_rows] == [
        f"{n}-{k:03d}" for n in (5, 0) for k in range(50)
    ]
    assert (
        report_rows[0].members
        == "radiation/2025-01-01, radiation/2025-01-01, radiation/2025-01-02"
    )


def test_repaired_lakes_pass_audit_and_original_files_are_retained(
    spark, odd_dir, tmp_path
):
    tables = Tables(spark, odd_dir)
    repair = repair_lakes(tables["lake_files"], tables["lake_folders"], tmp_path)
    assert Audit(repair.files, repair.folders).passed()
    retained_files = to_multiset(repair.files) + to_multiset(
        repair.quarantine.select(*repair.files.columns)
    )
    assert to_multiset(tables["lake_files"]) <= retained_files


def test_catalog_classifies_columns_by_their_values(spark):
    contents = {
        "export/2025-01-01.csv": b"who,since,amount,note\nAAAAAAAA00001,2025-01-01,12,INSCRIT\n",
        "export/2025-01-03.csv": b"\xef\xbb\xbfWHO;since;amount;note\nAAAAAAAA00002;;7;\n",
        "export/2025-01-04_copy.csv": None,
        "towns/list.txt": b"town\nLyon 3e\n",
    }
    catalog_df = catalog.discover_datasets(make_files_df(spark, contents))
    columns = (
        "path_pattern",
        "column_name",
        "data_type",
        "personal_data",
        "n_files",
        "n_null",
    )
    daily_pattern = "{lake_id}/export/{yyyy-MM-dd}.csv"
    assert set(to_multiset(catalog_df.select(*columns))) == {
        (daily_pattern, "who", "string", "pseudonymous_identifier", 2, 0),
        (daily_pattern, "since", "date", "linked_to_client", 2, 1),
        (daily_pattern, "amount", "bigint", "linked_to_client", 2, 0),
        (daily_pattern, "note", "string", "credit_information", 2, 1),
        ("{lake_id}/export/{yyyy-MM-dd}{suffix}.csv", None, "unknown", "unknown", 1, 0),
        ("{lake_id}/towns/{name}.txt", "town", "string", "none", 1, 0),
    }
