"""Compute daily status transitions for multiple branch lakes in one job, from their raw files."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit

from watchbook.functions.dates import file_date
from watchbook.operators import audit, ingest, schedule
from watchbook.operators.feeds import stack_feeds
from watchbook.operators.frames import union_all
from watchbook.operators.skew import LookupTable
from watchbook.policy import DEFAULT_POLICY, Policy
from watchbook.schema import FEED_FILE_KEY, IS_FEED_FILE, KEY, STATUS_HEADER
from watchbook.sources import file_tasks, raw_files
from watchbook.sources.day_writer import write_csv_days
from watchbook.sources.stored_table import StoredTable
from watchbook.workspace import materialize, scratch_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BranchRun:
    """Result of a branch run: the unioned feed rows and skipped file and line counts per lake."""

    rows: DataFrame
    skipped: DataFrame


def run_branches(
    files: DataFrame,
    day: date,
    output_dir: str,
    policy: Policy = DEFAULT_POLICY,
    folders: DataFrame | None = None,
    status_heading: str = STATUS_HEADER,
) -> BranchRun:
    """Compute a day's promotions and delistings for every lake from its raw history files.

    Writes the day's files to ``<output_dir>/lakes/<lake_id>/<feed>/<day>.csv`` and the counts of
    skipped files and lines to the table ``<output_dir>/skipped``. Pass ``folders`` to include
    lakes that have no files.
    """
    spark = files.sparkSession
    key_cols = ("lake_id", KEY)
    history_files = audit.select_feed_files(
        files.filter("folder = 'inscription'")
    ).filter(f"file_date IS NULL OR file_date < DATE '{day}'")
    parsed = scratch_table(ingest.parse_typed_rows_lenient(history_files))
    lakes = union_all([files, folders])
    if audit.is_chunked(files):
        bad_files = (
            parsed.filter("skipped = 'file'")
            .select(*FEED_FILE_KEY, "skipped")
            .distinct()
        )
        bad_files = LookupTable(bad_files, FEED_FILE_KEY)
        parsed = union_all([bad_files.onto(parsed, "left_anti"), bad_files.table])
        lakes = folders
    history = parsed.filter("skipped IS NULL")
    due_by_feed = {
        "inscription": schedule.get_due_promotions(history, day, policy, key_cols),
        "radiation": schedule.due_delistings(history, day, day, policy, key_cols),
    }
    rows = materialize(stack_feeds(due_by_feed, "lake_id"))
    required_files = (
        lakes.select("lake_id")
        .distinct()
        .selectExpr(
            "*",
            f"explode(array{tuple(due_by_feed)}) AS feed",
            f"DATE '{day}' AS file_date",
        )
    )
    write_csv_days(
        f"{output_dir}/lakes",
        rows,
        required_files,
        status_heading,
        "concat(lake_id, '/', feed)",
    )

    skipped_counts = StoredTable(spark, f"{output_dir}/skipped").replace(
        parsed.groupBy("lake_id").agg(
            expr("count_if(skipped = 'file') AS n_files"),
            expr("count_if(skipped = 'line') AS n_lines"),
        )
    )
    totals = skipped_counts.selectExpr(
        "coalesce(sum(n_files), 0)", "coalesce(sum(n_lines), 0)"
    ).first()
    log.info("%s: skipped %d files and %d lines of history", day, *totals)
    return BranchRun(rows, skipped_counts)


def run_branch_roots(
    spark: SparkSession,
    roots: Sequence[str],
    day: date,
    output_dir: str,
    policy: Policy = DEFAULT_POLICY,
    status_heading: str = STATUS_HEADER,
) -> BranchRun:
    """Run :func:`run_branches` for lakes on disk. Files dated ``day`` or later are not read."""
    listing, folders = raw_files.list_lakes(spark, roots, ["inscription"])
    is_history = coalesce(file_date(col("file_name")) < day, lit(True))
    history_files = listing.filter(IS_FEED_FILE).filter(is_history)
    chunks = raw_files.read_file_chunks(history_files, file_tasks.whole_lines)
    return run_branches(chunks, day, output_dir, policy, folders, status_heading)
