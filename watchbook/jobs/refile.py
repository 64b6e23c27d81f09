"""Write daily partitions to a lake: full export, insert-if-absent, overwrite and restatement."""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from watchbook.days import ONE_DAY, date_range
from watchbook.operators import restate
from watchbook.operators.feeds import nullify_non_feed_columns, stack_feeds
from watchbook.operators.frames import from_tuples, union_all
from watchbook.policy import DEFAULT_POLICY, Policy
from watchbook.schema import FEEDS, KEY
from watchbook.sources import storage
from watchbook.sources.lake import (
    DailyLake,
    ParquetLake,
    build_feed_day_grid,
    build_file_date_filter,
)
from watchbook.sources.stored_table import StoredTable
from watchbook.workspace import materialize, scratch_table

log = logging.getLogger(__name__)


def get_write_status(existing_feeds: Collection[str]) -> str:
    """Return a day's insert-if-absent status, given the feeds that already have a file for it."""
    if not existing_feeds:
        return "written"
    return "skipped" if len(existing_feeds) == len(FEEDS) else "partial"


def export_feeds(lake: DailyLake, feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Write every day in the feeds' date range and return the manifest."""
    rows = stack_feeds(feeds)
    row_counts = dict(
        rows.filter("file_date IS NOT NULL").groupBy("file_date").count().collect()
    )
    days = date_range(min(row_counts), max(row_counts)) if row_counts else []
    return lake.write(rows, build_feed_day_grid(lake.spark, days), row_counts)


def seed(lake: DailyLake, feeds: Mapping[str, DataFrame]) -> None:
    """Run a one-time backfill of missing days from the feed tables, resuming if interrupted."""
    marker_path = storage.join(lake.root, "_SEEDED")
    if not storage.exists(marker_path):
        feeds_by_day = lake.filed()
        missing_rows = {
            feed: rows.filter(
                f"NOT {build_file_date_filter([day for day in feeds_by_day if feed in feeds_by_day[day]])}"
            )
            for feed, rows in feeds.items()
        }
        lake.write(stack_feeds(missing_rows))
        storage.touch(marker_path)


def _prepare_incoming_rows(rows: DataFrame) -> tuple[DataFrame, list[date]]:
    """Return the rows of known feeds and their sorted distinct days, which are few enough to collect."""
    rows = rows.filter(f"feed IN {FEEDS}")
    return rows, sorted(day for (day,) in rows.select("file_date").distinct().collect())


def add_days(lake: DailyLake, incoming: DataFrame) -> DataFrame:
    """Write the incoming days that have no files yet, leaving all other days unchanged.

    Returns each incoming day's ``status`` and its row count per feed after the write.
    """
    incoming, days = _prepare_incoming_rows(incoming)
    feeds_by_day = lake.filed()
    statuses = [get_write_status(feeds_by_day.get(day, ())) for day in days]
    for day in (day for day, status in zip(days, statuses) if status == "partial"):
        log.warning(
            "%s is half-written: only %s exist", day, ", ".join(feeds_by_day[day])
        )
    if new_days := [day for day in days if day not in feeds_by_day]:
        lake.write_days(incoming, new_days)

    day_statuses = from_tuples(
        lake.spark, zip(days, statuses), "file_date date, status string"
    )
    stored = lake.read_days(days)
    counts = stored.groupBy("file_date").agg(
        *[expr(f"count_if(feed = '{feed}') AS n_{feed}") for feed in FEEDS]
    )
    return materialize(day_statuses.join(counts, "file_date", "left").fillna(0))


def replace_days(lake: DailyLake, incoming: DataFrame) -> DataFrame:
    """Overwrite all three feeds for each incoming day, including feeds with no incoming rows.

    Returns the before and after row counts and the distinct key count per feed and day in the lake.
    """
    incoming, days = _prepare_incoming_rows(incoming)
    partition_columns = ("feed", "file_date")
    counts_before = (
        lake.read_days(days)
        .groupBy(*partition_columns)
        .agg(expr("count(*) AS n_before"))
    )
    counts_before = materialize(counts_before)
    lake.write_days(incoming, days)

    counts_after = (
        lake.read_stacked()
        .groupBy(*partition_columns)
        .agg(expr("count(*) AS n_after"), expr(f"count(DISTINCT {KEY}) AS n_keys"))
    )
    return materialize(
        union_all(
            [counts_before, counts_after, build_feed_day_grid(lake.spark, lake.filed())]
        )
        .groupBy(*partition_columns)
        .agg(
            *[
                expr(f"coalesce(sum({metric}), 0) AS {metric}")
                for metric in ("n_before", "n_after", "n_keys")
            ]
        )
        .selectExpr(
            *partition_columns,
            f"{build_file_date_filter(days)} AS replaced",
            "if(replaced, n_before, n_after) AS n_before",
            "n_after",
            "n_keys",
        )
    )


def restate_days(
    lake: DailyLake,
    incoming: DataFrame,
    last: date,
    out: str,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Overwrite the incoming days and restate every day from the earliest one through ``last``.

    Returns the rows retracted and added by the restatement, which are written to the table ``out``
    before the lake is modified. To resume an interrupted run, rerun it with the same arguments; it
    reuses the corrections computed from the unmodified lake.
    """
    incoming, days = _prepare_incoming_rows(incoming)
    first = min([*days, last + ONE_DAY])
    incoming = nullify_non_feed_columns(incoming)
    in_range = f"file_date <= DATE '{last}'"
    existing_rows = lake.read_stacked(first, last).filter(
        f"NOT {build_file_date_filter(days)}"
    )
    input_rows = existing_rows.unionByName(incoming.filter(in_range))
    if not isinstance(lake, ParquetLake):
        # Stage text input so it is parsed only once. Parquet is read in place, pruned by feed and column.
        input_rows = scratch_table(input_rows)
    history = lake.history("inscription", first)
    restated_rows = scratch_table(
        restate.restated(history, input_rows, first, last, policy)
    )

    table = StoredTable(lake.spark, out)
    version = table.last_number() or 0
    version += storage.exists(storage.join(table.path, f"_APPLIED_{version}"))
    corrections = table.replace(restate.corrections(input_rows, restated_rows), version)
    if days:
        days = {*days, *(date_range(first, last) if first <= last else ())}
        lake.write_days(
            restated_rows.unionByName(incoming.filter(f"NOT {in_range}")), days
        )
    storage.touch(storage.join(table.path, f"_APPLIED_{version}"))
    return corrections
