"""Upload lakes between root directories, or into a store backed by a table of files.

Uploads are idempotent: they overwrite matching paths byte for byte and never delete files.
"""

from __future__ import annotations

import logging
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from watchbook.jobs.audit import Audit
from watchbook.jobs.validate import validate_files
from watchbook.operators import uploads
from watchbook.operators.frames import union_all
from watchbook.operators.skew import salted_join
from watchbook.policy import DEFAULT_POLICY, Policy
from watchbook.schema import FILE_PATH_COLUMNS
from watchbook.sources import raw_files, storage
from watchbook.sources.stored_table import StoredTable
from watchbook.workspace import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class UploadResult:
    """The upload manifest (``action``, size and checksum per path) and the unreadable source files."""

    manifest: DataFrame
    unreadable: DataFrame


def _report_upload(manifest: DataFrame, unreadable: DataFrame) -> UploadResult:
    if n_unreadable := unreadable.count():
        log.warning(
            "%d source files could not be read and were not uploaded", n_unreadable
        )
    return UploadResult(manifest, unreadable)


def publish_root(
    spark: SparkSession,
    source: str,
    destination: str,
    days: Collection[date] | None = None,
) -> UploadResult:
    """Copy the files under ``source`` to the same relative paths under ``destination``.

    If ``days`` is given, only those days are copied. The manifest lists the copied files.
    """
    source, destination = storage.qualify_path(spark, source), storage.qualify_path(
        spark, destination
    )
    if not storage.is_folder(source):
        raise FileNotFoundError(f"there is no lake at {source}")
    storage.make_folder(destination)
    existing_files, source_files = (
        uploads.filter_files_by_day(raw_files.list_lakes(spark, [root]).files, days)
        for root in (destination, source)
    )
    copy_results = materialize(raw_files.copy_files(source_files, destination))
    manifest = (
        copy_results.filter("md5 IS NOT NULL")
        .join(
            existing_files.selectExpr(*FILE_PATH_COLUMNS, "'replaced' AS action"),
            list(FILE_PATH_COLUMNS),
            "left",
        )
        .selectExpr(
            *FILE_PATH_COLUMNS,
            "nvl(action, 'added') AS action",
            "file_size AS size_bytes",
            "md5",
        )
    )
    return _report_upload(
        manifest, copy_results.filter("md5 IS NULL").select(*FILE_PATH_COLUMNS)
    )


class RemoteStore:
    """A store for multiple lakes, backed by a table under ``path`` with one row per file.

    Before the first upload, it contains the files in ``initial``.
    """

    def __init__(
        self, spark: SparkSession, path: str, initial: DataFrame | None = None
    ):
        self._files = StoredTable(spark, f"{path}/files", key=FILE_PATH_COLUMNS)
        self._initial = initial
        self.unreadable = StoredTable(spark, f"{path}/unreadable_sources")
        self.held_back = StoredTable(spark, f"{path}/held_back_findings")

    def files(self) -> DataFrame | None:
        """Return the files currently in the store."""
        return self._files.read() if self._files.exists() else self._initial

    def upload(
        self, files: DataFrame, days: Collection[date] | None = None
    ) -> UploadResult:
        """Upsert the readable ``files`` into the store, optionally filtered to ``days``."""
        files = uploads.filter_files_by_day(files, days)
        readable = files.filter("content IS NOT NULL")
        existing_files = union_all([self.files(), files.limit(0)])
        merged_files = self._merge(readable)
        unreadable = self.unreadable.replace(
            files.filter("content IS NULL").select(*FILE_PATH_COLUMNS)
        )
        return _report_upload(
            uploads.build_upload_manifest(merged_files, readable, existing_files),
            unreadable,
        )

    def _merge(self, files: DataFrame) -> DataFrame:
        """Upsert ``files`` into the store. After the first upload, other files are not rewritten."""
        if self._initial is None or self._files.exists():
            self._files.upsert(files)
        else:
            self._files.replace(uploads.merge_uploads(files, self._initial))
        return self._files.read()

    def upload_sound_lakes(
        self, files: DataFrame, folders: DataFrame, policy: Policy = DEFAULT_POLICY
    ) -> DataFrame:
        """Upload the lakes that pass both the audit and validation, and return a per-lake report.

        The findings for rejected lakes are written to :attr:`held_back`.
        """
        step_findings = [
            Audit(files, folders).findings().selectExpr("'audit' AS step", "*"),
            validate_files(files, folders, policy).violations.selectExpr(
                "'rules' AS step", "*"
            ),
        ]
        findings = self.held_back.replace(union_all(step_findings))
        summary_inputs = [
            findings.select("lake_id", "step"),
            files.selectExpr("lake_id", "content IS NOT NULL AS is_readable"),
            folders.select("lake_id"),
        ]
        lake_summary = materialize(
            union_all(summary_inputs)
            .groupBy("lake_id")
            .agg(
                expr("count_if(step = 'audit') = 0 AS audit_passed"),
                expr("count_if(step = 'rules') = 0 AS rules_passed"),
                expr("if(count(step) = 0, count_if(is_readable), 0) AS n_uploaded"),
            )
        )
        valid_lakes = lake_summary.filter("audit_passed AND rules_passed").select(
            "lake_id"
        )
        files_to_upload = salted_join(
            files, valid_lakes, ["lake_id"], "left_semi"
        ).filter("content IS NOT NULL")
        merged_files = self._merge(files_to_upload)
        remote_stats = merged_files.groupBy("lake_id").agg(
            expr("count(*) AS n_remote_files"),
            expr("sum(length(content)) AS remote_bytes"),
        )
        return lake_summary.join(remote_stats, "lake_id", "left").fillna(0)
