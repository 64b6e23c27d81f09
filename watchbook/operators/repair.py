"""Repair feed files: recover readable records, deduplicate files and backfill missing days."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat_ws, expr, lit, size, transform

from watchbook.functions import csv_text
from watchbook.functions.feed_records import expected_header
from watchbook.operators import audit, ingest, schedule
from watchbook.operators.feeds import encode_rows, stack_feeds
from watchbook.operators.frames import union_all
from watchbook.operators.recovery import recover_tables
from watchbook.operators.skew import salted_join
from watchbook.policy import DEFAULT_POLICY, Policy
from watchbook.schema import FEED_FILE_KEY, KEY, STATUS_HEADER
from watchbook.workspace import materialize, scratch_table

_FEED_DAY_KEYS = ["lake_id", "feed", "file_date"]
_CLIENT_KEYS = ("lake_id", KEY)

DAMAGE = (
    f"coalesce({audit.FILE_ERROR}, if(n_ragged > 0, 'ragged_rows', NULL)) AS damage"
)


def _build_file_content(lines: Column, status_header: str) -> Column:
    header = array_join(expected_header(status_header), ",")
    return concat_ws(csv_text.RECORD_END, header, lines, lit("")).cast("binary")


def repair_files(files: DataFrame, status_header: str = STATUS_HEADER) -> DataFrame:
    """Return each feed file with its error (``damage``) and repaired content (``mended``).

    Columns are matched by name when the header contains them all, and by position otherwise.
    Records with too few fields, or with values beyond the header, are dropped and counted in
    ``n_rows_lost``. ``damage`` is null for valid files, and ``mended`` is null for both valid and
    unrecoverable files.
    """
    positions = col("positions")
    width = col("stated_width")

    def has_valid_width(values: Column) -> Column:
        extra_values = array_join(F.slice(values, width + 1, size(values)), "")
        return (size(values) >= col("needed_width")) & (extra_values == "")

    def to_csv_line(values: Column) -> Column:
        return array_join(
            transform(positions, lambda pos: csv_text.quote(values[pos])), ","
        )

    audited_files = (
        audit.measure(audit.select_feed_files(files), status_header)
        .withColumn("wrong_header", expr("if(has_header, NULL, header)"))
        .selectExpr(
            *FEED_FILE_KEY,
            "file_date",
            "modified_at",
            "expected",
            "n_rows",
            DAMAGE,
            "content AS bytes",
        )
        .selectExpr("*", "if(damage != 'bad_name', bytes, NULL) AS content")
    )
    match_by_name = "array_size(array_except(expected, names)) <=> 0"
    return (
        recover_tables(audited_files)
        .selectExpr(
            "*",
            f"transform(expected, (name, i) -> if({match_by_name},"
            " int(array_position(names, name)) - 1, i)) AS positions",
        )
        .selectExpr("*", "array_max(positions) + 1 AS needed_width")
        .selectExpr(
            "*", f"if({match_by_name}, size(names), needed_width) AS stated_width"
        )
        .withColumn(
            "lines", transform(F.filter("records", has_valid_width), to_csv_line)
        )
        .withColumn("mended", _build_file_content(col("lines"), status_header))
        .selectExpr(
            *FEED_FILE_KEY,
            "file_date",
            "modified_at",
            "damage",
            "bytes AS content",
            "if(array_size(lines) > 0 OR array_size(records) = 0, mended, NULL) AS mended",
            "coalesce(array_size(lines), n_rows) AS n_rows",
            "coalesce(array_size(records) - array_size(lines), 0L) AS n_rows_lost",
        )
    )


def resolve_file_actions(repaired_files: DataFrame) -> DataFrame:
    """Assign each file an ``action``: ``kept``, ``mended``, ``superseded`` or ``quarantined``.

    When a day has several usable versions, keep the one with the most records, since corrections
    add missing rows. Ties prefer a valid file, then the canonical file name, then the latest
    modification time.
    """
    files = repaired_files.selectExpr(
        "* EXCEPT (content, mended)",
        "damage IS NULL OR mended IS NOT NULL AS is_usable",
    )
    has_canonical_name = "file_name = concat(file_date, '.csv')"
    priority = (
        f"struct(n_rows, damage IS NULL, {has_canonical_name}, modified_at, file_name)"
    )
    duplicate_days = (
        files.filter("is_usable")
        .groupBy(*_FEED_DAY_KEYS)
        .agg(
            expr(f"max({priority}).file_name AS winner"), expr("count(*) AS n_versions")
        )
        .filter("n_versions > 1")
    )
    action = """
        CASE WHEN NOT is_usable THEN 'quarantined' WHEN file_name != winner THEN 'superseded'
             WHEN damage IS NULL THEN 'kept' ELSE 'mended' END AS action
    """
    return salted_join(files, duplicate_days, _FEED_DAY_KEYS).selectExpr(
        *FEED_FILE_KEY,
        "file_date",
        action,
        "if(is_usable AND file_name != winner, 'duplicate_date', damage) AS finding",
        "n_rows",
        "n_rows_lost",
    )


def reconstruct_missing_rows(
    valid_files: DataFrame, policy: Policy = DEFAULT_POLICY
) -> tuple[DataFrame, DataFrame]:
    """Return the stacked backfill rows and the days missing from each feed of ``valid_files``.

    Backfill rows are the promotions and delistings that, according to the lake's own history, are
    due on a missing day and not recorded elsewhere. Lookups and admissions cannot be derived, so
    they are not backfilled.
    """
    missing_days = materialize(
        audit.missing_days(audit.select_feed_files(valid_files)).withColumnRenamed(
            "missing_date", "file_date"
        )
    )
    # Parse each lake's history once, since both promotions and delistings read it.
    history = scratch_table(
        ingest.parse_valid_rows(valid_files.filter("folder != 'consultation'")).filter(
            f"{KEY} IS NOT NULL"
        )
    )
    inscription = history.filter("feed = 'inscription'")

    def filter_to_missing_days(feed: str, df: DataFrame) -> DataFrame:
        return df.withColumn("feed", lit(feed)).join(
            missing_days, _FEED_DAY_KEYS, "left_semi"
        )

    unrecorded = schedule.missed_promotions(inscription, date.max, policy, _CLIENT_KEYS)
    promotions = materialize(
        filter_to_missing_days(
            "inscription", schedule.build_promotion_rows(unrecorded, _CLIENT_KEYS)
        )
    )
    listing_keys = [*_CLIENT_KEYS, "date_inscription"]
    due_delistings = schedule.due_delistings(
        union_all([inscription, promotions]), date.min, date.max, policy, _CLIENT_KEYS
    )
    recorded_delistings = (
        history.filter("feed = 'radiation'").select(*listing_keys).distinct()
    )
    delistings = (
        filter_to_missing_days("radiation", due_delistings)
        .distinct()
        .join(recorded_delistings, listing_keys, "left_anti")
    )

    return (
        stack_feeds({"inscription": promotions, "radiation": delistings}, "lake_id"),
        missing_days,
    )


def build_daily_files(
    rows: DataFrame, days: DataFrame, status_header: str = STATUS_HEADER
) -> DataFrame:
    """Build one file row per entry in ``days``, with the whole CSV in a single ``content`` value."""
    return (
        union_all([encode_rows(rows, "lake_id"), days])
        .groupBy(*_FEED_DAY_KEYS)
        .agg(expr("sort_array(collect_list(line)) AS lines"))
        .select(
            *_FEED_DAY_KEYS,
            expr("concat(file_date, '.csv') AS file_name"),
            expr("CAST(file_date AS timestamp_ntz) AS modified_at"),
            _build_file_content(col("lines"), status_header).alias("content"),
            expr("bigint(size(lines)) AS n_rows"),
        )
    )
