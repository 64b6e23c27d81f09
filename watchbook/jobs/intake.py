"""Jobs that populate the register from candidates, subject to the daily event target."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame

from watchbook.jobs.daily import DayRun, check_day_writable
from watchbook.operators import draws, intake
from watchbook.operators.advance import add_delistings_and_lookups
from watchbook.operators.clients import get_key_occurrences
from watchbook.operators.feeds import filter_filed_before, stack_feeds
from watchbook.operators.frames import build_calendar, union_all
from watchbook.policy import DEFAULT_POLICY, Policy
from watchbook.sources.lake import DailyLake
from watchbook.workspace import materialize


def run_intake_day(
    lake: DailyLake,
    candidates: DataFrame,
    day: date | str | None = None,
    overwrite: bool = False,
    policy: Policy = DEFAULT_POLICY,
    seed: int = draws.DEFAULT_SEED,
    filed: Mapping[str, DataFrame] | None = None,
) -> DayRun:
    """Write one day's feeds at the target volumes using only its candidates, without an inbox.

    Assigns keys to candidates that have none, fills the quota, then samples and resolves the day's
    control lookups. Unseen keys in those lookups come from candidates who were not admitted.
    History is read from the lake unless ``filed`` supplies the feeds as DataFrames.
    """
    run = check_day_writable(lake, day, overwrite)
    if run.status != "written":
        return run
    day = run.day
    inscription, consultation = (
        filter_filed_before(filed[feed], day) if filed else lake.history(feed, day)
        for feed in ("inscription", "consultation")
    )
    known_keys = get_key_occurrences(inscription, consultation)
    keyed_candidates = draws.assign_keys(
        candidates.filter(f"date_candidature = DATE '{day}'"),
        "candidate_id",
        union_all([known_keys, candidates]),
        seed,
    )
    events = materialize(
        intake.backfill_intake(
            inscription, consultation, keyed_candidates, day, day, policy
        )
    )
    sampled = draws.sample_lookups(
        union_all([known_keys, events]), keyed_candidates, day, policy, seed
    )
    requests = materialize(sampled.withColumnRenamed("draw_no", "request_id"))
    rows = materialize(
        add_delistings_and_lookups(inscription, events, requests, day, day, policy)
    )
    lake.write_days(rows, [day])
    return replace(run, rows=rows)


def run_intake_range(
    lake: DailyLake,
    inscription: DataFrame,
    consultation: DataFrame,
    candidates: DataFrame,
    start: date,
    end: date,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Write each day's ``inscription`` file, subject to the daily event target; return the rows."""
    rows = materialize(
        intake.backfill_intake(
            inscription, consultation, candidates, start, end, policy
        )
    )
    required_files = build_calendar(lake.spark, start, end, "file_date").selectExpr(
        "'inscription' AS feed", "*"
    )
    lake.write(stack_feeds({"inscription": rows}), required_files)
    return rows
