"""Tests for intake quotas, key assignment and lookup sampling. All candidates are synthetic."""

import re
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import lit, pmod, xxhash64

from tests import day_by_day
from tests.support import to_multiset, day, read_file_tree, make_df
from watchbook import Policy
from watchbook.days import date_range
from watchbook.jobs.intake import run_intake_day
from watchbook.jobs.validate import validate_roots
from watchbook.operators import draws, intake
from watchbook.plans import daily as daily_plans
from watchbook.plans import intake as plans
from watchbook.sources.lake import CsvLake

FIRST, LAST = day("11-14"), day("11-14", 78)
INPUTS = ("inscription", "consultation", "candidates")


def keys(spark, values):
    return make_df(spark, "cle_bdf string", [(value,) for value in values])


def test_direct_quota_is_rounded_half_to_even(spark):
    watch_rows, expected = [], []
    for count, due_date in enumerate(date_range(day("01-01"), day("11-01"))):
        for key in (f"{count}-{n}" for n in range(count)):
            watch_rows.append(
                (
                    key,
                    "SURVEILLANCE",
                    None,
                    day_by_day.watch_date_for_promotion(key, due_date),
                    None,
                    due_date,
                )
            )
        remaining_quota = max(0, 300 - count)
        direct_quota = round(Fraction(3 * remaining_quota, 10))
        expected.append((due_date, count, direct_quota, remaining_quota - direct_quota))
    quota_df = intake.compute_daily_quota(
        make_df(spark, "inscription", watch_rows), day("01-01"), day("11-01")
    )
    assert to_multiset(quota_df) == Counter(expected)


@pytest.mark.parametrize("target", [3, 40])
def test_intake_backfill_matches_sequential_daily_runs(spark, odd, target):
    input_dfs = [make_df(spark, name, odd[name]) for name in INPUTS]
    intake_df = intake.backfill_intake(
        *input_dfs, FIRST, LAST, Policy(daily_events=target)
    )
    expected = day_by_day.expected_intake_rows(
        *[odd[name] for name in INPUTS], FIRST, LAST, target
    )
    assert to_multiset(intake_df) == Counter(expected)


def test_backfill_clears_backlog_of_candidates_who_reapply_daily(spark):
    candidates = [
        (0, f"KEY{n}", day("11-14", offset)) for n in range(11) for offset in range(7)
    ]
    input_dfs = [
        make_df(spark, name, candidates if name == "candidates" else [])
        for name in INPUTS
    ]
    intake_df = intake.backfill_intake(*input_dfs, FIRST, LAST, Policy(daily_events=2))
    assert to_multiset(intake_df) == Counter(
        day_by_day.expected_intake_rows([], [], candidates, FIRST, LAST, 2)
    )


def test_quota_backfill_writes_one_file_per_day(spark, odd, odd_dir, tmp_path):
    result_df = plans.quota_backfill(spark, odd_dir, str(tmp_path))
    expected = day_by_day.expected_intake_rows(
        *[odd[name] for name in INPUTS], FIRST, LAST
    )
    assert to_multiset(result_df) == Counter((row[-1], *row[:-1]) for row in expected)
    assert len(read_file_tree(tmp_path)) == 79
    assert CsvLake(spark, tmp_path).read("inscription").count() == len(expected)


def test_assigns_unique_keys_and_preserves_existing_keys(spark, odd, odd_dir):
    result = {
        row[0]: row[1:]
        for row in to_multiset(plans.assign_client_keys(spark, odd_dir)).elements()
    }
    new_keys = [key for key, assigned in result.values() if assigned]
    assert len(result) == len(odd["candidates"])
    assert all(
        result[n] == (key, False) for n, key, _ in odd["candidates"] if key is not None
    )
    assert len(set(new_keys)) == sum(key is None for _, key, _ in odd["candidates"]) > 0
    assert all(re.fullmatch("[A-Z]{8}[0-9]{5}", key) for key in new_keys)


def test_key_collisions_are_resolved_independently_of_row_order(spark):
    def collision_prone_key(hash_input):
        return pmod(xxhash64(hash_input), lit(40)).cast("string")

    def assign_keys(rows):
        clients_df = make_df(spark, "id bigint, cle_bdf string", rows)
        return to_multiset(
            draws.assign_keys(
                clients_df, "id", keys(spark, "01234567"), key_from=collision_prone_key
            )
        )

    rows = [(0, "8"), *[(n, None) for n in range(1, 13)]]
    result = assign_keys(rows)
    reversed_result = assign_keys(rows[::-1])
    assert result == reversed_result and result.total() == 13
    assert (
        len({key for _, key, assigned in result if assigned} - set("012345678")) == 12
    )


def test_known_keys_are_sampled_uniformly_regardless_of_row_count(spark):
    known_df = keys(spark, ["hot"] * 5000 + ["a", "b", None])
    candidates_df = keys(spark, ["a", None, *map(str, range(300)), "0"])
    samples = sorted(
        to_multiset(draws.sample_lookups(known_df, candidates_df, FIRST)).elements()
    )
    assert [row[:2] for row in samples] == list(
        enumerate(["known"] * 600 + ["new"] * 300, 1)
    )
    assert all(
        160 <= n <= 240 for n in Counter(row[2] for row in samples[:600]).values()
    )
    assert {row[2] for row in samples[600:]} == set(map(str, range(300)))


def test_known_keys_are_sampled_deterministically_with_replacement(spark):
    pool = [str(n) for n in range(600)]
    samples = to_multiset(
        draws.sample_lookups(keys(spark, pool), keys(spark, []), FIRST)
    )
    # Sampling 600 times from 600 keys yields 379 distinct keys on average (standard deviation ~8).
    assert 345 <= len({key for _, _, key, _ in samples}) <= 415
    assert samples == to_multiset(
        draws.sample_lookups(keys(spark, pool[::-1]), keys(spark, []), FIRST)
    )


def test_samples_only_new_keys_when_none_are_known(spark):
    samples = to_multiset(
        draws.sample_lookups(keys(spark, []), keys(spark, map(str, range(1200))), FIRST)
    )
    assert {row[:2] for row in samples} == {(n + 1, "new") for n in range(1000)}
    assert len({key for _, _, key, _ in samples}) == 1000


def test_control_lookups_are_sampled_from_known_and_new_pools(spark, odd, odd_dir):
    known_keys = {
        row[0] for row in odd["inscription"] + odd["consultation"] if row[-1] < FIRST
    }
    known_keys |= {row[1] for row in odd["admissions"] if row[3] == FIRST}
    samples = to_multiset(plans.sample_lookups(spark, odd_dir))
    origin_counts = Counter(
        (origin, key in known_keys) for _, origin, key, _ in samples
    )
    assert origin_counts == {("known", True): 600, ("new", False): 400}


def test_daily_intake_meets_target_and_answers_lookups_from_register(
    spark, odd, odd_dir
):
    rows = list(to_multiset(daily_plans.daily_intake_run(spark, odd_dir)).elements())
    events = [(*row[2:5], *row[6:8], FIRST) for row in rows if row[0] == "inscription"]
    visible_events = day_by_day.get_history_before(odd["inscription"], FIRST)
    visible_events += [
        day_by_day.Event(*e) for e in events if e[1:3] != ("INSCRIT", "PAIEMENT")
    ]
    lookups = [row for row in rows if row[0] == "consultation"]
    assert len(events) == 300 and 600 < len(lookups) <= 1000
    for _, _, key, answer, _, _, watch_date, listing_date, _ in lookups:
        assert (answer, watch_date, listing_date) == day_by_day.answer(
            visible_events, key, FIRST
        )


def test_bootstraps_empty_lake_from_candidates_without_keys(spark, tmp_path):
    candidates_df = make_df(spark, "candidates", [(n, None, FIRST) for n in range(800)])
    run = run_intake_day(CsvLake(spark, tmp_path), candidates_df, FIRST)
    assert to_multiset(run.rows.select("feed")) == {
        ("consultation",): 1000,
        ("inscription",): 300,
    }
    assert validate_roots(spark, tmp_path).passed()
