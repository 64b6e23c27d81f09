"""The daily job, its date-range backfill, and the scheduled job that also uploads its output."""

from __future__ import annotations

import logging
import time
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame

from watchbook.days import resolve_date, date_range
from watchbook.jobs.publish import publish_root
from watchbook.jobs.refile import get_write_status
from watchbook.operators.advance import build_feed_rows
from watchbook.operators.frames import union_all
from watchbook.policy import DEFAULT_POLICY, Policy
from watchbook.sources.lake import CsvLake, DailyLake
from watchbook.workspace import materialize

log = logging.getLogger(__name__)

# The scheduled job has always read key digests as little-endian, unlike the default policy.
SCHEDULED_POLICY = replace(DEFAULT_POLICY, byte_order="little")


@dataclass(frozen=True)
class DayRun:
    """Result of a daily run.

    Attributes:
        status: ``written``; ``skipped`` if the day was already complete; ``partial`` if only some
            of its files exist. A partial day is left unchanged until rerun with ``overwrite``.
        existing: The feeds that had a file for the day before the run.
        rows: The unioned feed rows that were written, or None if the day was not written.
    """

    day: date
    status: str
    existing: tuple[str, ...]
    rows: DataFrame | None = None


def check_day_writable(
    lake: DailyLake, day: date | str | None, overwrite: bool
) -> DayRun:
    """Check which of a day's files exist and decide whether to write the day."""
    day = resolve_date(day)
    existing = tuple(lake.filed().get(day, ()))
    status = get_write_status(existing)
    if status == "partial":
        log.warning("%s is half-written: only %s exist", day, ", ".join(existing))
    elif status == "skipped":
        log.info("%s is filed already", day)
    return DayRun(day, "written" if overwrite else status, existing)


def run_range(
    lake: DailyLake,
    admissions: DataFrame,
    requests: DataFrame,
    start: date | str,
    end: date | str,
    policy: Policy = DEFAULT_POLICY,
    history: DataFrame | None = None,
) -> DataFrame:
    """Write all three feeds for each day from ``start`` to ``end``, inclusive, and return the rows.

    Only history dated before ``start`` is read, so an interrupted run can safely be rerun. History
    comes from the lake unless ``history`` supplies the ``inscription`` feed as a DataFrame.
    """
    start = resolve_date(start)
    end = resolve_date(end)
    days = date_range(start, end)
    if history is None:
        history = lake.history("inscription", start)
    rows = materialize(
        build_feed_rows(history, admissions, requests, start, end, policy)
    )
    lake.write_days(rows, days)
    log.info("wrote %s to %s under %s", start, end, lake.root)
    return rows


def run_day(
    lake: DailyLake,
    admissions: DataFrame,
    requests: DataFrame,
    day: date | str | None = None,
    overwrite: bool = False,
    policy: Policy = DEFAULT_POLICY,
    history: DataFrame | None = None,
) -> DayRun:
    """Write one day (today by default) if none of its files exist or ``overwrite`` is set."""
    run = check_day_writable(lake, day, overwrite)
    if run.status != "written":
        return run
    rows = run_range(lake, admissions, requests, run.day, run.day, policy, history)
    return replace(run, rows=rows)


def run_and_publish(
    lake: CsvLake,
    remote_root: str,
    admissions: DataFrame,
    requests: DataFrame,
    day: date | str | None = None,
    overwrite: bool = False,
    skip_upload: bool = False,
    policy: Policy = SCHEDULED_POLICY,
    history: DataFrame | None = None,
) -> DataFrame:
    """Run the daily job, upload its files and return row and byte counts for each location.

    If the day is not written, the upload is skipped and the summary covers only local files.
    """
    start_time = time.monotonic()
    run = run_day(lake, admissions, requests, day, overwrite, policy, history)
    locations = {"local": lake}
    if run.status == "written" and not skip_upload:
        publish_root(lake.spark, lake.root, remote_root, [run.day])
        locations["remote"] = CsvLake(
            lake.spark, remote_root, status_heading=lake.status_heading
        )

    file_stats = union_all(
        store.measure(run.day).selectExpr(f"'{location}' AS place", "*")
        for location, store in locations.items()
    )
    summary = materialize(
        file_stats.selectExpr(
            "*", "sum(size_bytes) OVER (PARTITION BY place) AS total_bytes"
        )
    )
    for row in sorted(summary.collect()):
        log.info("%s %s %s: %d rows, %d of %d bytes", *row)
    log.info("%s took %.1f seconds", run.day, time.monotonic() - start_time)
    return summary
