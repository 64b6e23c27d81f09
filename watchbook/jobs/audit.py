"""Lake audit job: scan the files once, then build reports from the per-file statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from watchbook.operators import audit
from watchbook.schema import FEEDS, STATUS_HEADER
from watchbook.sources import raw_files
from watchbook.workspace import materialize


def build_manifest_from_roots(spark: SparkSession, *roots: str) -> DataFrame:
    """Build a manifest of feed files from the lakes' directory listings, without reading them."""
    return audit.build_file_manifest(
        raw_files.list_lakes(spark, roots, FEEDS).files, "file_size"
    )


class Audit:
    """Audit of one or more lakes, built from DataFrames of their files and folders.

    ``status_heading`` is the name of the status column in the CSV headers.
    """

    def __init__(
        self, files: DataFrame, folders: DataFrame, status_heading: str = STATUS_HEADER
    ):
        self._inspected = materialize(audit.inspect_files(files, status_heading))
        self._layout = audit.check_feed_folders(files, folders)
        self.stats = self._inspected.filter("fault IS NULL")

    @classmethod
    def of_roots(
        cls, spark: SparkSession, *roots: str, status_heading: str = STATUS_HEADER
    ) -> Audit:
        """Audit lakes on disk, using each root's index as its ``lake_id``."""
        return cls(*raw_files.read_feed_files(spark, roots), status_heading)

    def findings(self) -> DataFrame:
        """Return all audit findings."""
        return audit.findings(self._inspected, self._layout)

    def evidence(self) -> DataFrame:
        """Return finding details: actual headers, files with duplicate dates and read errors."""
        return audit.evidence(self._inspected)

    def verdict(self) -> DataFrame:
        """Return file counts, row counts and pass/fail status per lake."""
        return audit.verdict(self.stats, self.findings(), self._layout)

    def problems(self) -> DataFrame:
        """Return the first findings of each lake, in read order."""
        return audit.build_problem_report(materialize(self.findings()))

    def coverage(self) -> DataFrame:
        """Return the date range and size of each feed."""
        return audit.compute_feed_coverage(self.stats)

    def gaps(self) -> DataFrame:
        """Return the first missing dates of each feed that has gaps."""
        return audit.preview_missing_days(self.stats)

    def duplicates(self) -> DataFrame:
        """Return groups of identical files. These are informational and do not fail the audit."""
        return audit.build_duplicate_report(self.stats)

    def passed(self) -> bool:
        """Return True if no lake has any findings."""
        return self.findings().isEmpty()
