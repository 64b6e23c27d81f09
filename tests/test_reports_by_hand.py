"""Report tests on a small synthetic register, with manually computed expected results.

The first client is watched, promoted on time and delisted on time. The second is listed, delisted,
and listed again without the delisting that was due 21 days later. The third is watched twice and
misses the promotion due after 35 days.
"""

import pytest

from tests.support import to_multiset, day, make_df, write_table
from watchbook.operators import rules
from watchbook.plans.index import all_queries

K1, K2, K3 = (f"AAAAAAAA0000{n}" for n in (1, 2, 3))
UNLISTED = "NON_INSCRIT"
WATCHED = "SURVEILLANCE"
LISTED = "INSCRIT"
DELISTED = "RADIE"


def watch(key, watch_date):
    return (key, WATCHED, "PAIEMENT", watch_date, None, watch_date)


def make_lookup_row(key, month_day, status):
    return (key, day(month_day), status, None, None, day(month_day))


LOOKUP_REQUESTS = [
    (K1, "02-03"),
    (K1, "02-26"),
    (K1, "02-27"),
    (K2, "02-28"),
    (K2, "03-01"),
    ("?", "03-01"),
]
TABLES = {
    "inscription": [
        watch(K1, day("01-01")),
        (K1, LISTED, "PAIEMENT", day("01-01"), day("02-04"), day("02-04")),
        (K2, LISTED, "SURENDETTEMENT", None, day("01-01"), day("01-01")),
        (K2, LISTED, "SURENDETTEMENT", None, day("03-01"), day("03-01")),
        watch(K3, day("01-01")),
        watch(K3, day("01-10")),
    ],
    "radiation": [
        (K1, day("02-04"), day("02-27"), "PAIEMENT", day("02-27")),
        (K2, day("01-01"), day("01-22"), "SURENDETTEMENT", day("01-22")),
    ],
    "consultation": [
        make_lookup_row(K1, "01-01", WATCHED),
        make_lookup_row("NEW", "01-01", UNLISTED),
        make_lookup_row("NEW", "01-01", UNLISTED),
        make_lookup_row(None, "01-01", UNLISTED),
        make_lookup_row("NEW", "01-08", UNLISTED),
        make_lookup_row(K1, "01-15", WATCHED),
        make_lookup_row(K1, "02-12", LISTED),
        make_lookup_row(K1, "02-12", UNLISTED),
        make_lookup_row(K1, "02-13", WATCHED),
    ],
    "lookup_requests": [
        (i, key, day(month_day), None)
        for i, (key, month_day) in enumerate(LOOKUP_REQUESTS)
    ],
}


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("by-hand")
    for table_name, rows in TABLES.items():
        write_table(tables_dir / f"{table_name}.parquet", table_name, rows)
    return lambda name, predicate="true": set(
        to_multiset(all_queries()[name](spark, str(tables_dir)).filter(predicate))
    )


def test_effective_status_as_of(report):
    assert [row[3:] for row in sorted(report("effective_status_as_of"))] == [
        (WATCHED, day("01-01")),
        (LISTED, day("02-04")),
        (DELISTED, day("02-27")),
        (DELISTED, day("01-22")),
        (LISTED, day("03-01")),
        (UNLISTED, None),
    ]


def test_status_intervals(report):
    assert report("status_intervals") == {
        (K1, day("01-01"), day("02-04"), WATCHED, day("01-01"), None),
        (K1, day("02-04"), None, LISTED, day("01-01"), day("02-04")),
        (K2, day("01-01"), day("03-01"), LISTED, None, day("01-01")),
        (K2, day("03-01"), None, LISTED, None, day("03-01")),
        (K3, day("01-01"), day("01-10"), WATCHED, day("01-01"), None),
        (K3, day("01-10"), None, WATCHED, day("01-10"), None),
    }


def test_client_history(report):
    assert report("client_history") == {
        (K1, 1, 1, "2025-01-01", "2025-02-04|PAIEMENT|2025-01-01"),
        (K2, 0, 2, "", "2025-01-01|SURENDETTEMENT|;2025-03-01|SURENDETTEMENT|"),
        (K3, 2, 0, "2025-01-01;2025-01-10", ""),
    }


def test_missed_transitions(report):
    assert report("missed_promotions") == {(K3, day("01-10"), day("02-14"), None)}
    assert report("missed_delistings") == {(K2, day("03-01"), day("03-22"), True)}


def test_daily_register_stock(report):
    counts_by_date = {row[0]: row[1:] for row in report("daily_register_stock")}
    assert len(counts_by_date) == 317
    sample_days = ("01-21", "01-22", "02-04", "02-27", "03-01", "11-13")
    expected = [(2, 1, 0), (2, 0, 1), (1, 1, 1), (1, 0, 2), (1, 1, 1), (1, 1, 1)]
    assert [counts_by_date[day(month_day)] for month_day in sample_days] == expected


def test_watch_cohort_funnel(report):
    assert report("watch_cohort_funnel") == {(day("01-01"), 2, 1, 1, 1.0, 34.0, 23.0)}


def test_status_projection(report):
    # The monthly transition rate is 1 in 10 for both watched -> delisted and delisted -> listed.
    assert report("status_projection", "step IN (1, 2)") == {
        (1, WATCHED, 0.9),
        (1, LISTED, 1.1),
        (1, DELISTED, 1.0),
        (2, WATCHED, 0.81),
        (2, LISTED, 1.2),
        (2, DELISTED, 0.99),
    }


def test_delisting_survival(report):
    assert report("delisting_survival", "age_days IN (21, 23, 120)") == {
        ("PAIEMENT", 21, 1, 0, 1.0),
        ("PAIEMENT", 23, 1, 1, 0.0),
        ("PAIEMENT", 120, 0, 0, 0.0),
        ("SURENDETTEMENT", 21, 2, 1, 0.5),
        ("SURENDETTEMENT", 23, 1, 0, 0.5),
        ("SURENDETTEMENT", 120, 1, 0, 0.5),
    }


def test_status_transitions(report):
    assert report("status_transitions") == {
        (UNLISTED, UNLISTED, 1, 1, 7.0, False),
        (WATCHED, WATCHED, 1, 1, 14.0, False),
        (WATCHED, LISTED, 1, 1, 28.0, False),
        (LISTED, WATCHED, 1, 1, 1.0, True),
    }


def test_known_client_share(report):
    assert report("known_client_share", "file_date < DATE '2025-01-15'") == {
        (day("01-01"), 4, 1, 1, 0.25),
        (day("01-08"), 1, 1, 0, 1.0),
    }


def test_unusual_days(report):
    # Successive Wednesdays from 1 January have 4, 1, 1, 0, 0, 0, 2 and 0 lookups.
    results_by_date = {
        row[1]: row[2:] for row in report("unusual_days", "feed = 'consultation'")
    }
    assert [results_by_date[day("01-29", 7 * week)] for week in range(4)] == [
        (0, None, "no_baseline"),
        (0, 1, "low"),
        (2, 0, "high"),
        (0, 0, "normal"),
    ]


def test_promotion_must_occur_31_to_37_days_after_watch(spark):
    rows = []
    for delay in (30, 31, 37, 38):
        listing_date = day("01-01", delay)
        rows.append(watch(f"{delay}", day("01-01")))
        rows.append((f"{delay}", LISTED, "PAIEMENT", None, listing_date, listing_date))
    violations_df = rules.find_rule_violations(
        "R2", {"inscription": make_df(spark, "inscription", rows)}
    )
    assert set(to_multiset(violations_df.select("cle_bdf"))) == {("30",), ("38",)}
