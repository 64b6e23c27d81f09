"""Validate typed feeds or raw files against the consistency rules, and quarantine invalid rows."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from watchbook.operators import audit, ingest, rules
from watchbook.operators.feeds import stack_feeds
from watchbook.operators.frames import filter_without_pushdown, union_all
from watchbook.operators.skew import LookupTable
from watchbook.policy import DEFAULT_POLICY, Policy
from watchbook.schema import FEED_FILE_KEY, FEEDS, KEY, ROW_COLUMNS, table_columns
from watchbook.sources import raw_files
from watchbook.sources.stored_table import StoredTable
from watchbook.sources.tables import Tables
from watchbook.workspace import scratch_table

FILE_CHECKS = ("structure", "parse", *rules.RULES)
VIOLATION_DETAIL_COLUMNS = (
    *FEED_FILE_KEY,
    "record_no",
    "rule_id",
    "file_date",
    *ROW_COLUMNS,
    "last_watch",
)


@dataclass(frozen=True)
class ValidationResult:
    """All violations with their ``rule_id``, and a pass/fail result per check."""

    violations: DataFrame
    verdicts: DataFrame

    def passed(self) -> bool:
        """Return whether every check passed."""
        return self.violations.isEmpty()


def validate_tables(
    tables: Tables, out: str, policy: Policy = DEFAULT_POLICY
) -> ValidationResult:
    """Validate the three feed tables against all rules and write the violations to ``out``."""
    tables.require(*FEEDS)
    violations = rules.union_violations(rules.flag_feeds(tables.feeds(), policy))
    stored = StoredTable(tables.spark, out).replace(violations)
    return ValidationResult(stored, rules.verdicts(stored, list(rules.RULES)))


def _find_file_violations(files: DataFrame, policy: Policy) -> DataFrame:
    """Return the records that violate a rule, plus rejected files with ``rule_id`` set to ``parse``."""
    # Consultations make up most of the rows. Drop those that pass the row-level checks, as no later
    # check needs them.
    is_invalid_consultation = " OR ".join(
        f"({rules.ROW_VIOLATION_CONDITIONS[r]})"
        for r in rules.get_rule_ids("consultation")
    )
    candidate_rows = filter_without_pushdown(
        ingest.parse_rows_with_load_log(files),
        f"section != 'accepted' AND (section != 'consultation' OR {is_invalid_consultation})",
        *dict.fromkeys((*ingest.RECORD_COLUMNS, *ingest.REJECTION_COLUMNS, "section")),
    )
    accepted = parsed = scratch_table(candidate_rows, partition_by=["section"])
    rejected = parsed.filter("section = 'rejected'").select(*ingest.REJECTION_COLUMNS)
    if audit.is_chunked(files):
        rejected = ingest.get_first_rejections(rejected)
        accepted = LookupTable(rejected.select(*FEED_FILE_KEY), FEED_FILE_KEY).onto(
            parsed, "left_anti"
        )
    feeds = {
        feed: accepted.filter(f"section = '{feed}'").select(
            "lake_id", "file_name", "record_no", *table_columns(feed)
        )
        for feed in FEEDS
    }
    flagged = rules.flag_feeds(feeds, policy, ("lake_id", KEY), with_last_watch=True)
    last_watch = expr("if(rule_id = 'R2', last_watch, NULL)")
    rule_violations = rules.union_violations(flagged).withColumn(
        "last_watch", last_watch
    )
    parse_errors = rejected.selectExpr("*", "'parse' AS rule_id")
    return union_all([rule_violations.select(*VIOLATION_DETAIL_COLUMNS), parse_errors])


def validate_files(
    files: DataFrame,
    folders: DataFrame | None = None,
    policy: Policy = DEFAULT_POLICY,
    out: str | None = None,
) -> ValidationResult:
    """Check each lake for parse errors, rule violations and, if ``folders`` is given, missing folders.

    All checks run even if one fails. Keys never match across lakes, and rows from rejected files
    are excluded from rule evaluation. Each violation identifies its file, record and client. If
    ``out`` is given, all violations are written there.
    """
    violations = _find_file_violations(files, policy)
    lake_ids = None
    if folders is not None:
        layout = audit.check_feed_folders(files, folders)
        missing_folders = layout.filter("NOT is_present").selectExpr(
            "lake_id", "feed", "'structure' AS rule_id"
        )
        violations = union_all([violations, missing_folders])
        lake_ids = layout.select("lake_id")
    if out:
        violations = StoredTable(files.sparkSession, out).replace(violations)
    return ValidationResult(
        violations,
        rules.verdicts(union_all([violations, lake_ids]), FILE_CHECKS, ["lake_id"]),
    )


def validate_roots(
    spark: SparkSession,
    *roots: str,
    policy: Policy = DEFAULT_POLICY,
    out: str | None = None,
) -> ValidationResult:
    """Run :func:`validate_files` on lakes on disk, using each root's index as its ``lake_id``."""
    return validate_files(*raw_files.read_feed_files(spark, roots), policy, out)


class Quarantine:
    """Clean feed tables for analysts, stored alongside their quarantined rows.

    All are partitions of a single write, so each run replaces them atomically.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = StoredTable(spark, path, partition_by=["verdict", "feed"])

    def split(
        self, feeds: Mapping[str, DataFrame], policy: Policy = DEFAULT_POLICY
    ) -> DataFrame:
        """Store each row as clean or quarantined, and return the counts per feed and file date.

        Rows are validated once, against the unfiltered feeds.
        """
        flagged = {
            feed: rules.with_broken_rules(rows, feed)
            for feed, rows in rules.flag_feeds(feeds, policy).items()
        }
        stored = self._table.replace(
            stack_feeds(flagged, "broken_rules").selectExpr(
                "*", "if(broken_rules IS NULL, 'clean', 'quarantined') AS verdict"
            )
        )
        return stored.groupBy("feed", "file_date").agg(
            expr("count_if(verdict = 'clean') AS n_clean"),
            expr("count_if(verdict = 'quarantined') AS n_quarantined"),
        )

    def clean(self, feed: str) -> DataFrame:
        """Return the rows of ``feed`` that pass all rules."""
        rows = self._table.read().filter(f"verdict = 'clean' AND feed = '{feed}'")
        return rows.select(*table_columns(feed))

    def held_back(self) -> DataFrame:
        """Return each quarantined row once, with all of its ``broken_rules``."""
        return self._table.read().filter("verdict = 'quarantined'").drop("verdict")
