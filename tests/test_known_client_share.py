"""Tests for the daily share of known clients. All clients are synthetic."""

import pytest

from tests.support import to_multiset, day, run_sql, sql_of, write_table
from watchbook.plans.reports import known_client_share

# Client key -> (days in January with an incident, days in January with a lookup).
CLIENTS = {
    "no incident": ([], [2, 2, 3]),
    "incident before": ([1, 1], [2, 3]),
    "incident that day": ([2], [2, 2, 4]),
    "incident after": ([3], [2, 3, 4]),
    "no lookup": ([5], []),
    "": ([], [3, 3, 4]),
    None: ([1], [2, 2, 6]),
}


@pytest.mark.parametrize("hot", [(), ("", "incident that day"), tuple(CLIENTS)])
def test_matches_sql_with_hot_null_and_duplicate_keys(spark, tmp_path, hot):
    for feed, feed_index in (("inscription", 0), ("consultation", 1)):
        rows = []
        for key, days in CLIENTS.items():
            client_rows = [
                (key, None, None, None, None, day(f"01-0{day_of_month}"))
                for day_of_month in days[feed_index]
            ]
            rows += client_rows * (12_000 if key in hot else 1)
        for part in range(2):
            write_table(
                tmp_path / f"{feed}.parquet" / f"{part}.parquet", feed, rows[part::2]
            )
    expected = run_sql(sql_of("known_client_share"), tmp_path)
    assert to_multiset(known_client_share(spark, tmp_path)) == to_multiset(expected)


def test_empty_feeds_return_no_rows(spark, tmp_path):
    for feed in ("inscription", "consultation"):
        write_table(tmp_path / f"{feed}.parquet", feed, [])
    assert known_client_share(spark, tmp_path).count() == 0


def test_shuffles_on_client_key_once(spark, odd_dir, capsys):
    known_client_share(spark, odd_dir).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange hashpartitioning(cle_bdf") == 1
    assert "Broadcast" not in plan
