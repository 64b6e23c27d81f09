"""Tests for the physical plan properties that the queries need in order to scale."""

import re

import pytest

from tests.support import write_table
from watchbook.plans.index import all_queries


@pytest.fixture
def plan_of(spark, odd_dir, capsys):
    def explain(name, tables_dir=odd_dir):
        all_queries()[name](spark, tables_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("delisting_calendar", 0),
        ("encode_feed", 0),
        ("file_stats", 0),
        ("ingest_rejections", 0),
        ("lookup_rule_violations", 0),
        ("scan_feed_lenient", 0),
        ("missing_days", 1),
        ("promotion_calendar", 1),
        ("lookup_answer_audit", 1),
        ("inscription_rule_violations", 1),
        ("status_as_of", 1),
        ("status_transitions", 3),
    ],
)
def test_plan_has_expected_shuffles_and_no_python_udfs_or_nested_loops(
    plan_of, name, shuffles
):
    plan = plan_of(name)
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == shuffles
    assert not re.search("Cartesian|NestedLoop|Python|InArrow|SinglePartition", plan)


@pytest.mark.parametrize(
    ("name", "scans", "shuffles"),
    [("status_as_of", 4, 3), ("effective_status_as_of", 6, 4)],
)
def test_hot_key_adds_only_pre_aggregation_shuffles(
    plan_of, odd, tmp_path, name, scans, shuffles
):
    for table in ("lookup_requests", "inscription", "radiation"):
        write_table(
            tmp_path / f"{table}.parquet", table, odd[table] + odd[table][:1] * 30_000
        )
    plan = plan_of(name, str(tmp_path))
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan, re.MULTILINE)) == scans
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == shuffles
    assert re.search(r"hashpartitioning\(cle_bdf#\d+, _slice", plan)


def test_date_filters_are_pushed_down(plan_of):
    assert "LessThan(file_date,2025-10-01)" in plan_of("scan_history")
    assert "GreaterThanOrEqual(date_inscription,2025-10-21)" in plan_of(
        "due_delistings"
    )


def test_file_name_queries_prune_content_column(plan_of):
    assert "content" not in plan_of("bad_filenames") + plan_of("missing_feeds")


def test_daily_candidate_limit_is_applied_before_shuffle(plan_of):
    assert re.search(r"row_number\(\), 300, Partial", plan_of("admit_candidates"))
