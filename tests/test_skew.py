"""Tests that skew handling redistributes hot keys without changing query results."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests import day_by_day
from tests.support import to_multiset, day, make_df, run_sql, sql_of
from watchbook.operators import rules, skew, status
from watchbook.operators.skew import SLICE, HotKeys, top_n_per_group, salted_join
from watchbook.plans.index import all_queries

HOT_KEY = "AAAAAAAA00000"


@pytest.fixture(scope="module")
def requests(spark):
    """Build skewed requests: one third identical rows, one third null keys, and the rest varied."""
    return spark.range(90_000, numPartitions=12).selectExpr(
        f"array('{HOT_KEY}', printf('AAAAAAAA%05d', id % 200), NULL)[id % 3] AS cle_bdf",
        "DATE '2025-09-01' + int(if(id % 3 = 0, 0, id % 7 * 11)) AS date_consultation",
    )


def test_duplicate_rows_and_null_keys_are_spread_across_salt_buckets(requests):
    hot_keys = HotKeys.of(["cle_bdf"], requests)
    max_bucket_size = (
        hot_keys.scatter(requests)
        .groupBy("cle_bdf", SLICE)
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert len(hot_keys.slices) == 2
    assert max_bucket_size < 15_000


def test_query_planning_handles_thousands_of_hot_keys(spark):
    df = spark.range(4096)
    hot_keys = HotKeys(
        ("id",),
        {key_hash: 2 for (key_hash,) in to_multiset(df.selectExpr("xxhash64(id)"))},
    )
    assert (
        hot_keys.scatter(df).join(hot_keys.replicate(df), ["id", SLICE]).count() == 4096
    )


@pytest.mark.parametrize(
    "name",
    [
        "effective_status_as_of",
        "key_format_audit",
        "listing_as_of",
        "lookup_answer_audit",
        "register_backfill",
        "resaved_duplicates",
        "stream_lookup_answers",
        "validate_lake",
        "validate_lake_files",
        "watch_as_of",
    ],
)
def test_queries_match_reference_sql_with_skew_handling_forced(
    spark, odd_dir, monkeypatch, name
):
    monkeypatch.setattr(skew, "_SAMPLED_SHARE", 1.0)
    monkeypatch.setattr(skew, "_ROWS_PER_SLICE", 2)
    monkeypatch.setattr(skew, "_MOST_BROADCAST_HASHES", 0)
    assert to_multiset(all_queries()[name](spark, odd_dir)) == to_multiset(
        run_sql(sql_of(name), odd_dir)
    )


def test_salted_status_lookup_matches_brute_force(spark, odd, requests):
    events = day_by_day.get_history_before(odd["inscription"], day("12-31", 999))
    expected = {
        (*request, *day_by_day.answer(events, *request)): n
        for request, n in to_multiset(requests).items()
    }
    inscription_df = make_df(spark, "inscription", odd["inscription"])
    assert to_multiset(status.status_as_of(requests, inscription_df)) == Counter(
        expected
    )


def test_redelivered_requests_are_deduplicated_regardless_of_key_skew(spark, requests):
    deliveries_df = requests.selectExpr("xxhash64(*) AS request_id", "*")
    answers_df = status.status_as_of(
        deliveries_df, make_df(spark, "inscription"), once_per="request_id"
    )
    assert to_multiset(answers_df.select(*deliveries_df.columns)) == to_multiset(
        deliveries_df.distinct()
    )


def test_request_column_colliding_with_event_column_is_rejected(spark, requests):
    colliding_df = requests.selectExpr("*", "date_consultation AS watch")
    with pytest.raises(ValueError, match="watch"):
        status.status_as_of(colliding_df, make_df(spark, "inscription"))


def test_prefilter_is_skipped_above_broadcast_threshold(spark, monkeypatch):
    lookup_df = spark.range(10)
    keys_df = spark.range(3)
    assert skew.prefilter_by_keys(lookup_df, keys_df, ["id"]).count() == 3
    monkeypatch.setattr(skew, "_MOST_BROADCAST_HASHES", 2)
    assert skew.prefilter_by_keys(lookup_df, keys_df, ["id"]) is lookup_df


def test_listings_are_replicated_to_every_salt_bucket_of_their_key(spark, requests):
    listing_row = (HOT_KEY, "INSCRIT", "PAIEMENT", None, day("09-12"), day("09-12"))
    radiation_df = requests.selectExpr(
        "cle_bdf",
        "date_consultation AS date_inscription",
        "DATE '2026-01-01' AS date_radiation",
    )
    flagged_df = rules.flag_radiation(
        radiation_df, make_df(spark, "inscription", [listing_row])
    )
    flags = to_multiset(flagged_df.select("cle_bdf", "date_inscription", "R5", "R6"))
    assert flags.total() == 90_000
    for key, listing_date, is_orphaned, is_mismatched in flags:
        assert (is_orphaned, is_mismatched) == (
            key != HOT_KEY,
            (key, listing_date) != (HOT_KEY, day("09-12")),
        )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, requests, how):
    lookup_df = make_df(
        spark,
        "cle_bdf string, n bigint",
        [(HOT_KEY, 1), ("AAAAAAAA00001", 2), (None, 3)],
    )
    joined_df = salted_join(requests, lookup_df, ["cle_bdf"], how)
    assert to_multiset(joined_df) == to_multiset(
        requests.join(lookup_df, "cle_bdf", how)
    )


@pytest.mark.parametrize("limit", [3, 1500])
def test_top_n_per_group(spark, limit):
    df = spark.range(8000).selectExpr("id % 2 AS parity", "id")
    expected = [(n % 2, n, n // 2 + 1) for n in range(2 * limit)]
    assert to_multiset(
        top_n_per_group(df, ["parity"], ["id"], limit, "rank")
    ) == Counter(expected)


@pytest.mark.parametrize("how", ["left", "inner", "left_anti"])
def test_lookup_join_above_broadcast_threshold_matches_broadcast_join(
    spark, monkeypatch, how
):
    df = spark.range(40_000).selectExpr("if(id % 3 = 0, NULL, id % 50) AS key", "id")
    lookup_table = skew.LookupTable(
        make_df(spark, "key bigint, fact string", [(None, "hot"), (7, "x")]), ["key"]
    )
    broadcast_result = to_multiset(lookup_table.onto(df, how))
    monkeypatch.setattr(skew, "MOST_BROADCAST_BYTES", 0)
    assert to_multiset(lookup_table.onto(df, how)) == broadcast_result
    assert how == "left_anti" or (None, 0, "hot") in broadcast_result
