"""Queries on quotas, candidates and control lookups."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from watchbook.jobs.intake import run_intake_range
from watchbook.operators import draws, intake
from watchbook.operators.clients import get_key_occurrences
from watchbook.operators.feeds import filter_filed_before
from watchbook.operators.frames import union_all
from watchbook.plans.period import LAST_INBOX_DAY, RUN_DAY
from watchbook.schema import KEY
from watchbook.sources.lake import CsvLake
from watchbook.sources.tables import Tables
from watchbook.workspace import new_temp_folder


def _load_key_occurrences(tables: Tables) -> DataFrame:
    return get_key_occurrences(tables["inscription"], tables["consultation"])


def daily_quota(
    spark: SparkSession,
    sf_dir: str,
    start_date: date = RUN_DAY,
    end_date: date = LAST_INBOX_DAY,
) -> DataFrame:
    """Split each day's target, net of promotions, into direct listing and watch quotas."""
    return intake.compute_daily_quota(
        Tables(spark, sf_dir)["inscription"], start_date, end_date
    )


def admit_candidates(
    spark: SparkSession,
    sf_dir: str,
    start_date: date = RUN_DAY,
    end_date: date = LAST_INBOX_DAY,
) -> DataFrame:
    """Fill each day's quota with previously unseen candidates, assigning direct listings first."""
    tables = Tables(spark, sf_dir)
    quota_df = intake.compute_daily_quota(tables["inscription"], start_date, end_date)
    return intake.admit_candidates(
        tables["candidates"],
        _load_key_occurrences(tables),
        quota_df,
        start_date,
        end_date,
    )


def quota_backfill(
    spark: SparkSession,
    sf_dir: str,
    out: str | None = None,
    start_date: date = RUN_DAY,
    end_date: date = LAST_INBOX_DAY,
) -> DataFrame:
    """Backfill intake over a date range, with each day's admissions reducing later quotas."""
    tables = Tables(spark, sf_dir)
    lake = CsvLake(spark, out or new_temp_folder(spark, "lake"))
    intake_df = run_intake_range(
        lake,
        tables["inscription"],
        tables["consultation"],
        tables["candidates"],
        start_date,
        end_date,
    )
    return intake_df.selectExpr("file_date", "* EXCEPT (file_date)")


def assign_client_keys(
    spark: SparkSession, sf_dir: str, seed: int = draws.DEFAULT_SEED
) -> DataFrame:
    """Assign a unique pseudonymous key to each candidate that has no key."""
    tables = Tables(spark, sf_dir)
    candidates_df = tables["candidates"].select("candidate_id", KEY)
    return draws.assign_keys(
        candidates_df, "candidate_id", _load_key_occurrences(tables), seed
    )


def sample_lookups(
    spark: SparkSession,
    sf_dir: str,
    run_date: date = RUN_DAY,
    seed: int = draws.DEFAULT_SEED,
) -> DataFrame:
    """Sample control lookups for ``run_date`` from known clients and unseen candidates."""
    tables = Tables(spark, sf_dir)
    admitted_df = (
        tables["admissions"].filter(f"date_incident = DATE '{run_date}'").select(KEY)
    )
    known_keys_df = union_all(
        [filter_filed_before(_load_key_occurrences(tables), run_date), admitted_df]
    )
    return draws.sample_lookups(
        known_keys_df, tables["candidates"], run_date, seed=seed
    )
