"""Tests of lake restatement against a day-by-day reference model. All client data is synthetic."""

import random
from collections import Counter
from unittest.mock import Mock

import pytest

from tests import day_by_day
from tests.support import to_multiset, day, read_file_tree, make_df, run_sql
from watchbook.jobs import refile
from watchbook.jobs.refile import restate_days
from watchbook.operators.restate import restated
from watchbook.plans.common_sql import STACKED
from watchbook.plans.exchange import restate_later_days
from watchbook.schema import FEED_COLUMNS, FEEDS, ROW_COLUMNS, table_columns
from watchbook.sources.lake import CsvLake, ParquetLake
from watchbook.workspace import scratch_table

FIRST, LAST = day("02-10"), day("04-10")


def mask_non_feed_columns(row):
    fields = zip(ROW_COLUMNS, row[2:])
    return (
        *row[:2],
        *(value if name in FEED_COLUMNS[row[0]] else None for name, value in fields),
    )


def generate_random_rows(seed, n_rows):
    """Generate rows whose event dates are null or randomly offset from their file date."""
    rng = random.Random(seed)

    def generate_row():
        file_day = rng.randrange(110)
        offsets = [0, 0, 0, 1, -1, rng.randint(-40, 40)]
        dates = [
            rng.choice([None, *(day("01-01", file_day + offset) for offset in offsets)])
            for _ in range(4)
        ]
        status = rng.choice(["SURVEILLANCE", "SURVEILLANCE", "INSCRIT", None])
        incident_type = rng.choice(["PAIEMENT", "SURENDETTEMENT", None])
        key = rng.choice([None, *(f"K{n}" for n in range(n_rows // 12))])
        return mask_non_feed_columns(
            (
                rng.choice(FEEDS),
                day("01-01", file_day),
                key,
                status,
                incident_type,
                *dates,
            )
        )

    return [generate_row() for _ in range(n_rows)]


def expected_restatement(lake_rows, reissued_rows, end_date):
    """Return the expected lake rows and corrections after restatement, as multisets."""
    reissued_rows = [
        mask_non_feed_columns(row) for row in reissued_rows if row[0] in FEEDS
    ]
    reissued_dates = {row[1] for row in reissued_rows}
    before = Counter(
        [row for row in lake_rows if row[1] not in reissued_dates] + reissued_rows
    )
    after = Counter(
        day_by_day.expected_restated_rows(
            list(before.elements()), min(reissued_dates), end_date
        )
    )
    changed_rows = (row for row in before | after if before[row] != after[row])
    return after, Counter((*row, before[row], after[row]) for row in changed_rows)


@pytest.mark.parametrize("seed", [1, 2])
def test_range_restatement_matches_daily_model_and_is_idempotent(spark, seed):
    rows = generate_random_rows(seed, 4000)
    rows += rows[:300]
    expected = [
        r
        for r in day_by_day.expected_restated_rows(rows, FIRST, LAST)
        if FIRST <= r[1] <= LAST
    ]
    lake_df = make_df(spark, "reissued_rows", rows)
    history_df = lake_df.filter(f"feed = 'inscription' AND file_date < DATE '{FIRST}'")
    history_df = history_df.select(*table_columns("inscription"))
    range_df = lake_df.filter(f"file_date BETWEEN DATE '{FIRST}' AND DATE '{LAST}'")
    for input_df in (range_df, make_df(spark, "reissued_rows", expected)):
        assert to_multiset(restated(history_df, input_df, FIRST, LAST)) == Counter(
            expected
        )


def make_lookup_row(key, lookup_date, file_date=FIRST):
    return ("consultation", file_date, key, None, None, lookup_date, None, None, None)


def test_duplicate_lookups_are_preserved_and_spread_across_partitions(spark):
    watch_row = (
        "inscription",
        FIRST,
        "A",
        "SURVEILLANCE",
        "PAIEMENT",
        None,
        FIRST,
        None,
        None,
    )
    lookup_counts = {
        ("A", FIRST): 40_001,
        ("A", None): 1000,
        (None, FIRST): 999,
        ("", None): 1,
    }
    rows = [
        watch_row,
        *(make_lookup_row(*lookup) for lookup in Counter(lookup_counts).elements()),
    ]
    range_df = make_df(spark, "reissued_rows", rows)
    restated_df = restated(make_df(spark, "inscription"), range_df, FIRST, FIRST)
    assert to_multiset(restated_df) == Counter(
        day_by_day.expected_restated_rows(rows, FIRST, FIRST)
    )
    assert (
        max(to_multiset(restated_df.selectExpr("spark_partition_id()")).values())
        < len(rows) / 2
    )


def test_history_is_scanned_once_and_range_once_per_required_feed(spark):
    def with_read_counter(df):
        rows_read = spark.sparkContext.accumulator(0)

        def count_rows(batches):
            for batch in batches:
                rows_read.add(len(batch))
                yield batch

        return df.mapInArrow(count_rows, df.schema), rows_read

    watch_row = ("A", "SURVEILLANCE", "PAIEMENT", day("02-01"), None, day("02-01"))
    history_df, history_reads = with_read_counter(
        make_df(spark, "inscription", [watch_row])
    )
    range_df, range_reads = with_read_counter(
        make_df(spark, "reissued_rows", [make_lookup_row("A", FIRST)])
    )
    restated(history_df, range_df, FIRST, LAST).collect()
    assert (history_reads.value, range_reads.value) == (1, 2)


def test_parquet_lake_is_restated_without_staging_existing_days(
    spark, tmp_path, monkeypatch
):
    lake = ParquetLake(spark, tmp_path / "lake")
    end_date = day("02-11")
    rows = [make_lookup_row("A", end_date, end_date)] * 2
    reissued_rows = [make_lookup_row(None, FIRST)]
    lake.write(make_df(spark, "reissued_rows", rows))
    monkeypatch.setattr(
        refile, "scratch_table", scratch_table_spy := Mock(wraps=scratch_table)
    )
    corrections_df = restate_days(
        lake, make_df(spark, "reissued_rows", reissued_rows), end_date, tmp_path / "out"
    )
    assert (
        to_multiset(lake.read_stacked()),
        to_multiset(corrections_df),
    ) == expected_restatement(rows, reissued_rows, end_date)
    assert scratch_table_spy.call_count == 1


def test_restate_later_days_matches_model_on_edge_cases(spark, odd, odd_dir, tmp_path):
    lake_rows = to_multiset(run_sql(f"WITH {STACKED} FROM stacked", odd_dir)).elements()
    expected_rows, expected_corrections = expected_restatement(
        lake_rows, odd["reissued_rows"], day("11-13")
    )
    assert (
        to_multiset(restate_later_days(spark, odd_dir, tmp_path))
        == expected_corrections
    )
    assert (
        to_multiset(ParquetLake(spark, tmp_path / "lake").read_stacked())
        == expected_rows
    )


def test_rerun_after_partial_write_produces_same_lake_and_corrections(
    spark, tmp_path, monkeypatch
):
    rows = generate_random_rows(3, 600)
    reissued_rows = [
        row
        for row in generate_random_rows(4, 600)
        if row[1] in (FIRST, day("03-01"), day("04-15"))
    ]
    lake = CsvLake(spark, tmp_path / "lake")
    reissued_df = make_df(spark, "reissued_rows", reissued_rows)
    lake.write(make_df(spark, "reissued_rows", rows))

    def write_half_then_fail(restated_df, days):
        CsvLake.write_days(lake, restated_df, sorted(days)[::2])
        raise RuntimeError("power cut")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="power cut"):
        patch.setattr(lake, "write_days", write_half_then_fail)
        restate_days(lake, reissued_df, LAST, tmp_path / "out")
    corrections = to_multiset(restate_days(lake, reissued_df, LAST, tmp_path / "out"))
    assert (to_multiset(lake.read_stacked()), corrections) == expected_restatement(
        rows, reissued_rows, LAST
    )

    files_before = read_file_tree(tmp_path / "lake")
    assert restate_days(lake, reissued_df.limit(0), LAST, tmp_path / "out").count() == 0
    assert read_file_tree(tmp_path / "lake") == files_before
