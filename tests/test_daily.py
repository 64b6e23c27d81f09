"""Test the daily job and its variants. All client data is synthetic."""

import logging
from collections import Counter
from datetime import datetime

import pytest

from tests import day_by_day
from tests.odd_tables import build_edge_case_tables
from tests.support import (
    HEADERS,
    to_multiset,
    day,
    read_file_tree,
    make_df,
    write_test_files,
    get_file_stats,
)
from watchbook import Policy
from watchbook.days import date_range
from watchbook.jobs import daily
from watchbook.jobs.audit import Audit
from watchbook.jobs.branches import run_branch_roots
from watchbook.jobs.snapshot import StatusSnapshot
from watchbook.jobs.validate import validate_roots
from watchbook.operators import status
from watchbook.operators.advance import build_feed_rows
from watchbook.sources.lake import CsvLake

K1, K2, K3, K4 = (f"AAAAAAAA0000{n}" for n in (1, 2, 3, 4))
RECEIVED_AT = datetime(2025, 1, 1)


@pytest.fixture(scope="module")
def inbox(spark):
    """Build inputs for four clients with 34, 34, 35 and 33-day delays. K4 is never delisted."""
    incidents = [
        (K1, "PAIEMENT", day("01-01")),
        (K2, "SURENDETTEMENT", day("01-01")),
        (K3, "PAIEMENT", day("01-01")),
        (K3, "PAIEMENT", day("01-10")),
        (K4, "PAIEMENT", day("01-01")),
        (K4, "SURENDETTEMENT", day("01-15")),
        (K4, "PAIEMENT", day("01-20")),
    ]
    lookups = [("NEW", day("01-01")), (K4, day("01-21"))]
    lookups += [
        (K1, day(month_day)) for month_day in ("01-01", "02-04", "02-05", "03-01")
    ]
    return (
        make_df(
            spark,
            "admissions",
            [(n, *row, RECEIVED_AT) for n, row in enumerate(incidents)] * 2,
        ),
        make_df(
            spark,
            "lookup_requests",
            [(n, *row, RECEIVED_AT) for n, row in enumerate(lookups)] * 2,
        ),
    )


@pytest.fixture(scope="module")
def quarter(spark, inbox, tmp_path_factory):
    root = tmp_path_factory.mktemp("quarter")
    daily.run_range(CsvLake(spark, root), *inbox, "2025-01-01", "2025-03-10")
    return root


def test_client_lifecycles_match_hand_computed_results(spark, quarter):
    lake = CsvLake(spark, quarter)
    promotions_df = lake.read("inscription").filter(
        "statut = 'INSCRIT' AND type_incident = 'PAIEMENT'"
    )
    assert to_multiset(
        promotions_df.select("cle_bdf", "date_surveillance", "date_inscription")
    ) == Counter([(K1, day("01-01"), day("02-04")), (K3, day("01-10"), day("02-14"))])
    assert to_multiset(
        lake.read("radiation").select("cle_bdf", "date_radiation")
    ) == Counter([(K1, day("02-27")), (K2, day("01-22")), (K3, day("03-06"))])
    assert to_multiset(lake.read("consultation").drop("file_date")) == Counter(
        [
            ("NEW", day("01-01"), "NON_INSCRIT", None, None),
            (K1, day("01-01"), "SURVEILLANCE", day("01-01"), None),
            (K1, day("02-04"), "SURVEILLANCE", day("01-01"), None),
            (K1, day("02-05"), "INSCRIT", day("01-01"), day("02-04")),
            (K1, day("03-01"), "INSCRIT", day("01-01"), day("02-04")),
            (K4, day("01-21"), "INSCRIT", None, day("01-15")),
        ]
    )


def test_output_passes_audit_and_validation(spark, quarter):
    assert Audit.of_roots(spark, quarter).passed()
    assert validate_roots(spark, quarter).passed()


@pytest.mark.parametrize(("seed", "order"), [(1, "big"), (2, "little"), (3, "big")])
def test_date_range_matches_day_by_day_reference(spark, seed, order):
    tables = build_edge_case_tables(seed)
    names = ("inscription", "admissions", "lookup_requests")
    bounds = (day("11-10"), day("11-10", 90))
    result_df = build_feed_rows(
        *[make_df(spark, n, tables[n]) for n in names],
        *bounds,
        Policy(byte_order=order),
    )
    assert to_multiset(result_df) == Counter(
        day_by_day.expected_register_rows(*[tables[n] for n in names], *bounds, order)
    )


def test_incremental_runs_match_backfill(spark, inbox, quarter, tmp_path):
    all_files = read_file_tree(quarter)
    lake = CsvLake(spark, tmp_path)
    write_test_files(
        tmp_path,
        {name: text for name, text in all_files.items() if name[-14:] < "2025-02-04"},
    )
    for run_date in date_range(day("02-04"), day("02-05")):
        assert daily.run_day(lake, *inbox, run_date).status == "written"
    assert read_file_tree(tmp_path) == {
        n: text for n, text in all_files.items() if n[-14:] < "2025-02-06"
    }


def test_rerun_completes_interrupted_backfill(spark, inbox, quarter, tmp_path):
    all_files = read_file_tree(quarter)
    write_test_files(
        tmp_path,
        {n: text for n, text in all_files.items() if "inscription/2025-02" not in n},
    )
    out_of_range_stats = {
        name: stat
        for name, stat in get_file_stats(tmp_path).items()
        if "2025-02" not in name
    }
    daily.run_range(CsvLake(spark, tmp_path), *inbox, day("02-01"), day("02-28"))
    assert read_file_tree(tmp_path) == all_files
    assert out_of_range_stats.items() < get_file_stats(tmp_path).items()


def test_partial_day_is_reported_and_rewritten_only_with_overwrite(
    spark, inbox, quarter, tmp_path, caplog
):
    all_files = read_file_tree(quarter)
    write_test_files(
        tmp_path,
        {name: text for name, text in all_files.items() if "02-04" not in name},
    )
    # Simulate a partial write with a synthetic truncated file.
    lake = CsvLake(
        spark, write_test_files(tmp_path, {"consultation/2025-02-04.csv": b"cut sh"})
    )
    stats_before = get_file_stats(tmp_path)

    assert daily.run_day(lake, *inbox, "2025-02-03").status == "skipped"
    result = daily.run_day(lake, *inbox, "2025-02-04")
    assert (result.status, result.existing) == ("partial", ("consultation",))
    assert "2025-02-04 is half-written" in caplog.text
    assert get_file_stats(tmp_path) == stats_before

    assert daily.run_day(lake, *inbox, "2025-02-04", overwrite=True).status == "written"
    assert read_file_tree(tmp_path) == all_files


def test_scheduled_run_uploads_only_files_for_run_date(spark, inbox, tmp_path, caplog):
    caplog.set_level(logging.INFO, logger="watchbook")
    local = tmp_path / "local"
    remote = tmp_path / "new" / "remote"
    lake = CsvLake(
        spark,
        write_test_files(local, {"radiation/2024-12-31.csv": HEADERS["radiation"]}),
    )

    summary_df = daily.run_and_publish(
        lake, remote, *inbox, "2025-01-01", skip_upload=True
    )
    assert (summary_df.count(), remote.exists()) == (3, False)
    stats_before = get_file_stats(tmp_path)
    assert to_multiset(
        daily.run_and_publish(lake, remote, *inbox, "2025-01-01")
    ) == to_multiset(summary_df)
    assert get_file_stats(tmp_path) == stats_before

    summary_df = daily.run_and_publish(
        lake, remote, *inbox, "2025-01-01", overwrite=True
    )
    uploaded = read_file_tree(remote)
    assert uploaded == {
        name: text for name, text in read_file_tree(local).items() if "2025" in name
    }
    assert to_multiset(summary_df.select("total_bytes")) == {
        (sum(map(len, uploaded.values())),): 6
    }
    assert (
        "remote inscription 2025-01-01: 4 rows" in caplog.text
        and "seconds" in caplog.text
    )


def test_branch_run_tolerates_malformed_input(spark, tmp_path):
    # Synthetic bad input: a short row, a missing key, a malformed date and two unusable files.
    lines = [
        f"{K1},SURVEILLANCE,PAIEMENT,2025-01-01,,extra",
        "short",
        ",,,,",
        f"{K1},INSCRIT,,,x",
    ]
    history = {
        "inscription/2025-01-01.csv": "\r\n".join(["header", *lines, ""]).encode(),
        "inscription/2025-01-02.csv": b"\xff",
        "inscription/notes.csv": b"header\n",
        "inscription/2025-02-04.csv": f"header\n{K1},INSCRIT,,,2025-01-01\n".encode(),
    }
    roots = [write_test_files(tmp_path / "first", history), tmp_path / "absent"]
    result = run_branch_roots(spark, roots, day("02-04"), tmp_path / "out")

    promotion = f"{K1},INSCRIT,PAIEMENT,2025-01-01,2025-02-04\r\n".encode()
    assert to_multiset(result.skipped) == {(0, 2, 3): 1}
    assert read_file_tree(tmp_path / "out" / "lakes") == {
        "0/inscription/2025-02-04.csv": HEADERS["inscription"] + promotion,
        "0/radiation/2025-02-04.csv": HEADERS["radiation"],
        "1/inscription/2025-02-04.csv": HEADERS["inscription"],
        "1/radiation/2025-02-04.csv": HEADERS["radiation"],
    }


def test_snapshot_merge_is_order_independent_and_idempotent(spark, odd, tmp_path):
    rows = odd["inscription"]
    snapshot = StatusSnapshot(spark, tmp_path)
    for batch_index in range(3):
        assert (
            snapshot.merge(make_df(spark, "inscription", rows[batch_index::3])).count()
            > 0
        )
    history_df = make_df(spark, "inscription", rows)
    assert snapshot.merge(history_df).count() == 0
    assert to_multiset(snapshot.read()) == to_multiset(
        status.compute_current_status(history_df)
    )
