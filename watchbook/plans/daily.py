"""Queries for daily register runs and backfills. They write their daily files under ``out``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from watchbook.jobs import daily
from watchbook.jobs.branches import run_branches
from watchbook.jobs.intake import run_intake_day
from watchbook.operators import advance
from watchbook.plans.exchange import working_copy
from watchbook.plans.period import PARTIALLY_WRITTEN_DAY, LAST_INBOX_DAY, RUN_DAY
from watchbook.schema import KEY
from watchbook.sources.lake import CsvLake
from watchbook.sources.tables import Tables
from watchbook.workspace import new_temp_folder


def _load_inbox(tables: Tables) -> tuple[DataFrame, DataFrame]:
    return tables["admissions"], tables["lookup_requests"]


def _get_run_rows(run: daily.DayRun, lake: CsvLake) -> DataFrame:
    return lake.read_stacked(run.day, run.day) if run.rows is None else run.rows


def day_events(spark: SparkSession, sf_dir: str, day: date = RUN_DAY) -> DataFrame:
    """Build a day's ``inscription`` rows: promotions, direct listings and new watches."""
    tables = Tables(spark, sf_dir)
    return advance.build_inscription_rows(
        tables["inscription"], tables["admissions"], day, day
    )


def daily_register_run(
    spark: SparkSession,
    sf_dir: str,
    out: str | None = None,
    day: date | str | None = RUN_DAY,
    overwrite: bool = False,
) -> DataFrame:
    """Write a day's three feeds and return the rows, or the existing rows if the run is skipped."""
    tables = Tables(spark, sf_dir)
    lake = CsvLake(spark, out or new_temp_folder(spark, "lake"))
    run = daily.run_day(
        lake, *_load_inbox(tables), day, overwrite, history=tables["inscription"]
    )
    return _get_run_rows(run, lake)


def daily_run_and_publish(
    spark: SparkSession, sf_dir: str, out: str | None = None, day: date = RUN_DAY
) -> DataFrame:
    """Process and upload a day, then summarize the local and remote files.

    Uses the scheduled job's hash byte order.
    """
    tables = Tables(spark, sf_dir)
    out = out or new_temp_folder(spark, "lakes")
    lake = CsvLake(spark, f"{out}/local")
    remote = f"{out}/remote"
    return daily.run_and_publish(
        lake, remote, *_load_inbox(tables), day, history=tables["inscription"]
    )


def daily_intake_run(
    spark: SparkSession, sf_dir: str, out: str | None = None, day: date = RUN_DAY
) -> DataFrame:
    """Fill a day's quota from candidates, sample and answer control lookups, and write the feeds."""
    tables = Tables(spark, sf_dir)
    lake = CsvLake(spark, out or new_temp_folder(spark, "lake"))
    return _get_run_rows(
        run_intake_day(lake, tables["candidates"], day, filed=tables.feeds()), lake
    )


def register_backfill(
    spark: SparkSession,
    sf_dir: str,
    out: str | None = None,
    start_date: date = RUN_DAY,
    end_date: date = LAST_INBOX_DAY,
) -> DataFrame:
    """Backfill a date range in one job, producing the same rows as sequential daily runs."""
    tables = Tables(spark, sf_dir)
    lake = CsvLake(spark, out or new_temp_folder(spark, "lake"))
    return daily.run_range(
        lake, *_load_inbox(tables), start_date, end_date, history=tables["inscription"]
    )


def regenerate_day(
    spark: SparkSession,
    sf_dir: str,
    out: str | None = None,
    day: date = PARTIALLY_WRITTEN_DAY,
    overwrite: bool = True,
) -> DataFrame:
    """Reprocess a past day using the lake's history as of that day, and read back its rows."""
    tables = Tables(spark, sf_dir)
    lake = working_copy(tables, out)
    daily.run_day(lake, *_load_inbox(tables), day, overwrite)
    return lake.read_stacked(day, day)


def daily_run_from_files(
    spark: SparkSession, sf_dir: str, out: str | None = None, day: date = RUN_DAY
) -> DataFrame:
    """Derive a day's promotions and delistings for every branch lake from its raw files."""
    files = Tables(spark, sf_dir)["lake_files"]
    run = run_branches(files, day, out or new_temp_folder(spark, "branches"))
    date_columns = ("date_surveillance", "date_inscription", "date_radiation")
    return run.rows.select("lake_id", "feed", KEY, "type_incident", *date_columns)
