"""Queries that audit the branch lakes' raw files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from watchbook.jobs.audit import Audit
from watchbook.jobs.repair import repair_lakes
from watchbook.operators import audit
from watchbook.schema import FEED_FILE_KEY, STATUS_HEADER
from watchbook.sources.raw_files import Lakes
from watchbook.sources.stored_table import StoredTable
from watchbook.sources.tables import Tables
from watchbook.workspace import materialize, new_temp_folder


def _files(spark: SparkSession, sf_dir: str) -> DataFrame:
    return Tables(spark, sf_dir)["lake_files"]


def _load_lakes(spark: SparkSession, sf_dir: str) -> Lakes:
    return Lakes(_files(spark, sf_dir), Tables(spark, sf_dir)["lake_folders"])


def audit_lake(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find missing folders, invalid names, corrupt files, duplicate dates and gaps in each lake."""
    return Audit(*_load_lakes(spark, sf_dir)).findings()


def audit_evidence(
    spark: SparkSession,
    sf_dir: str,
    out: str | None = None,
    status_header: str = STATUS_HEADER,
) -> DataFrame:
    """Write and return the details of header mismatches, duplicate dates and unreadable files."""
    inspected = materialize(audit.inspect_files(_files(spark, sf_dir), status_header))
    table = StoredTable(spark, out or new_temp_folder(spark, "evidence"))
    return table.replace(audit.evidence(inspected))


def audit_verdict(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize each lake's audit with a pass/fail result."""
    return Audit(*_load_lakes(spark, sf_dir)).verdict()


def problem_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the first findings for each lake in a deterministic order."""
    return Audit(*_load_lakes(spark, sf_dir)).problems()


def repair_lake(spark: SparkSession, sf_dir: str, out: str | None = None) -> DataFrame:
    """Write repaired copies of the lakes and return the actions taken to pass the audit."""
    tables = Tables(spark, sf_dir)
    lakes = Lakes(tables.to_parse("lake_files"), tables["lake_folders"])
    return repair_lakes(*lakes, out or new_temp_folder(spark, "repaired")).actions


def file_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List each feed's CSV files with their dates and sizes."""
    return audit.build_file_manifest(_files(spark, sf_dir))


def missing_feeds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the feed folders missing from each lake."""
    return audit.missing_feeds(*_load_lakes(spark, sf_dir))


def bad_filenames(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the feed files whose names do not start with a date."""
    return (
        audit.select_feed_files(_files(spark, sf_dir))
        .filter("file_date IS NULL")
        .select(*FEED_FILE_KEY)
    )


def unreadable_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the dated feed files whose content is null, empty or invalid UTF-8."""
    unreadable = audit.select_feed_files(_files(spark, sf_dir)).filter(
        "fault = 'unreadable'"
    )
    return unreadable.select(*FEED_FILE_KEY, "file_date", "size_bytes")


def header_mismatches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how each mismatched header differs from its feed's schema."""
    return audit.find_header_mismatches(_files(spark, sf_dir))


def ragged_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count blank records and records with too few or too many fields in each malformed file."""
    return audit.ragged_rows(_files(spark, sf_dir))


def file_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the row count, size and digest of each readable daily file."""
    return audit.file_stats(_files(spark, sf_dir))


def lake_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each lake's readable daily files and their rows."""
    return audit.compute_lake_totals(
        file_stats(spark, sf_dir), audit.check_feed_folders(*_load_lakes(spark, sf_dir))
    )


def feed_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each feed's file count, row count and date range."""
    return audit.compute_feed_coverage(file_stats(spark, sf_dir))


def run_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recompute daily row and byte totals from the stored files."""
    return audit.summarize_runs(file_stats(spark, sf_dir))


def duplicate_dates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the dates for which a feed has multiple files."""
    return audit.find_duplicate_dates(_files(spark, sf_dir))


def duplicate_content(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the groups of byte-identical files in each lake."""
    return audit.find_duplicate_content(file_stats(spark, sf_dir))


def duplicate_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List each lake's first groups of identical files with their members."""
    return audit.build_duplicate_report(materialize(file_stats(spark, sf_dir)))


def resaved_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find files that contain the same records but are not byte-identical."""
    return audit.resaved_duplicates(_files(spark, sf_dir))


def missing_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the missing dates between each feed's first and last file."""
    return audit.missing_days(audit.select_readable_files(_files(spark, sf_dir)))


def missing_days_preview(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per feed with gaps, showing its earliest missing dates."""
    return audit.preview_missing_days(
        audit.select_readable_files(_files(spark, sf_dir))
    )
