"""Test CLI commands and exit codes. The malformed files are synthetic test data."""

import pytest

from tests.support import (
    HEADERS,
    to_multiset,
    day,
    read_file_tree,
    write_test_files,
    write_table,
)
from watchbook.cli import main
from watchbook.sources import file_tasks
from watchbook.sources.stored_table import StoredTable

pytestmark = pytest.mark.usefixtures("spark")


def run(*args):
    return main([str(arg) for arg in args])


@pytest.fixture
def sound(tmp_path):
    files = {
        f"{feed}/2025-01-0{n}.csv": header
        for feed, header in HEADERS.items()
        for n in (1, 2)
    }
    return write_test_files(tmp_path / "lake", files)


def test_audit_reports_identical_files_but_fails_only_on_findings(sound, capsys):
    assert run("audit", sound) == 0
    assert "radiation/2025-01-01, radiation/2025-01-02" in capsys.readouterr().out
    write_test_files(sound, {"radiation/.hidden.csv": b""})
    assert run("audit", sound) == 1
    assert "bad_name" in capsys.readouterr().out
    assert run("manifest", sound) == 0
    assert "0\tradiation\t.hidden.csv\t\t0" in capsys.readouterr().out


def test_rule_violations_fail_validation_and_block_gated_publish(
    sound, odd_dir, tmp_path
):
    assert run("validate", sound) == 0
    write_test_files(
        sound, {"radiation/2025-01-02.csv": HEADERS["radiation"] + b"A,,,\r\n"}
    )
    assert run("publish", sound, tmp_path / "remote", "--gated") == 1
    assert not (tmp_path / "remote").exists()
    assert run("validate-tables", odd_dir, "--out", tmp_path / "violations") == 1


def test_repair_writes_copy_without_modifying_source(sound, tmp_path):
    write_test_files(sound, {"radiation/2025-01-04.csv": HEADERS["radiation"].upper()})
    before = read_file_tree(sound)
    assert run("repair", sound, "--out", tmp_path / "out") == 0
    repaired = {f"radiation/2025-01-0{n}.csv": HEADERS["radiation"] for n in (3, 4)}
    assert (read_file_tree(sound), read_file_tree(tmp_path / "out" / "lake")) == (
        before,
        before | repaired,
    )


def test_repair_and_branches_preserve_custom_status_header(tmp_path):
    headers = {
        feed: header.replace(b"statut", b"situation")
        for feed, header in HEADERS.items()
    }
    lake = write_test_files(
        tmp_path / "lake", {f"{f}/2025-01-01.csv": headers[f] for f in headers}
    )
    options = ("--status-heading", "situation", "--out", tmp_path / "out")
    assert (
        run("repair", lake, *options)
        == run("branches", lake, *options, "--date", "2025-01-02")
        == 0
    )
    assert read_file_tree(tmp_path / "out/lake") == read_file_tree(lake)
    assert read_file_tree(tmp_path / "out/lakes")["0/inscription/2025-01-02.csv"].count(
        b"situation"
    )


def test_gated_publish_reports_failure_details(spark, sound, tmp_path, capsys):
    invalid_csv = b"who,from,to,why\r\n" + b"CULPRIT,2025-01-01,2025-01-02,\r\n"
    write_test_files(
        sound,
        {
            "radiation/2025-01-02 again.csv": invalid_csv,
            "radiation/2025-01-03.csv": b"\xff",
        },
    )
    assert (
        run(
            "publish",
            sound,
            tmp_path / "remote",
            "--gated",
            "--report",
            tmp_path / "why",
        )
        == 1
    )
    stdout = capsys.readouterr().out
    assert (
        "2025-01-02 again.csv\theader_mismatch\t2025-01-02\twho,from,to,why" in stdout
    )
    assert (
        "2025-01-02 again.csv\tduplicate_date" in stdout and "invalid_utf8\t0" in stdout
    )
    assert "2025-01-02 again.csv\t1\tR5\t2025-01-02\tCULPRIT" in stdout
    violations_df = StoredTable(spark, tmp_path / "why/violations").read()
    assert set(to_multiset(violations_df.select("rule_id"))) == {
        ("R5",),
        ("R6",),
        ("parse",),
    }
    assert StoredTable(spark, tmp_path / "why/evidence").read().count() == 4


def test_publish_lists_all_unreadable_source_files(
    sound, tmp_path, capsys, monkeypatch
):
    write_test_files(sound, {f"radiation/locked-{n}": b"" for n in range(350)})
    read_chunks = file_tasks._chunks
    monkeypatch.setattr(
        file_tasks, "_chunks", lambda uri: read_chunks(uri.replace("locked", "absent"))
    )
    assert run("publish", sound, tmp_path / "remote") == 1
    assert capsys.readouterr().out.count("locked-") == 350


def test_reissued_day_is_restated_and_synced(sound, tmp_path, capsys):
    assert run("sync", sound, "--out", tmp_path / "store") == 0
    lookup = (
        "consultation",
        day("01-02"),
        "A",
        "INSCRIT",
        None,
        day("01-02"),
        None,
        None,
        None,
    )
    write_table(tmp_path / "reissued_rows.parquet", "reissued_rows", [lookup])
    options = (
        "--inbox",
        tmp_path,
        "--last",
        "2025-01-02",
        "--out",
        tmp_path / "corrections",
    )
    assert run("restate", sound, *options) == 0
    assert (
        b"A,2025-01-02,NON_INSCRIT,,\r\n"
        in read_file_tree(sound)["consultation/2025-01-02.csv"]
    )
    assert run("sync", sound, "--out", tmp_path / "store") == 0
    expected_suffix = (
        "n_deleted\n0\tconsultation\t2025-01-02.csv\tchanged\t0\t1\t1\t0\n"
    )
    assert capsys.readouterr().out.endswith(expected_suffix)


def test_daily_is_idempotent_and_output_is_loadable(odd_dir, tmp_path, capsys):
    for status in ("written", "skipped"):
        assert (
            run("daily", tmp_path / "lake", "--inbox", odd_dir, "--date", "2025-11-14")
            == 0
        )
        assert f"2025-11-14: {status}" in capsys.readouterr().out
    assert run("load", tmp_path / "lake", "--out", tmp_path / "tables", "--strict") == 0


def test_follow_resumes_from_first_open_day(odd_dir, tmp_path, capsys):
    args = (
        "follow",
        tmp_path / "lake",
        "--inbox",
        odd_dir,
        "--out",
        tmp_path / "progress",
    )
    assert run(*args, "--first", "2026-01-30", "--grace-days", "60") == 0
    assert "first open day: 2026-01-30" in capsys.readouterr().out
    assert run(*args, "--first", "2026-01-30", "--close-through", "2026-01-31") == 0
    assert "first open day: 2026-02-01" in capsys.readouterr().out
    assert len(read_file_tree(tmp_path / "lake")) == 6


def test_rejects_invalid_input(tmp_path):
    assert run("publish", tmp_path / "absent", tmp_path / "remote") == 1
    assert run("daily", tmp_path, "--inbox", tmp_path / "absent") == 1
    with pytest.raises(SystemExit) as exc_info:
        run("daily", tmp_path, "--inbox", tmp_path, "--date", "2025-1-5")
    assert exc_info.value.code == 2
    assert read_file_tree(tmp_path) == {}


def test_queries_are_listed_and_run_by_name(odd_dir, tmp_path, capsys):
    assert run("queries") == 0
    assert "status_as_of" in capsys.readouterr().out
    assert run("query", "missing_feeds", odd_dir) == 0
    assert "consultation" in capsys.readouterr().out
    assert run("query", "missing_feeds", odd_dir, "--into", tmp_path) == 1
    assert run("query", "compact_feeds", odd_dir, "--into", tmp_path) == 0
    assert any(name.endswith(".parquet") for name in read_file_tree(tmp_path))
