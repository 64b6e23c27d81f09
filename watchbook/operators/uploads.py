"""Compare and merge two file stores, each represented as a DataFrame of files."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, substring

from watchbook.operators.frames import union_all
from watchbook.schema import FILE_PATH_COLUMNS


def filter_files_by_day(files: DataFrame, days: Collection[date] | None) -> DataFrame:
    """Return the files whose names start with one of ``days``, or all files if it is ``None``."""
    if days is None:
        return files
    return files.filter(substring("file_name", 1, 10).isin([str(day) for day in days]))


def drift(local: DataFrame, remote: DataFrame) -> DataFrame:
    """Return the paths that are missing, unreadable or different between two stores.

    Compares digests to avoid shuffling file contents.
    """

    def compute_digests(files: DataFrame, side: str) -> DataFrame:
        return files.selectExpr(
            *FILE_PATH_COLUMNS,
            f"true AS is_{side}",
            f"bigint(length(content)) AS {side}_bytes",
            f"unhex(sha2(content, 256)) AS {side}_digest",
        )

    drift_sql = """
        CASE WHEN is_remote IS NULL THEN 'only_local'
             WHEN is_local IS NULL THEN 'only_remote'
             WHEN local_digest IS NULL OR remote_digest IS NULL THEN 'unreadable'
             WHEN local_digest != remote_digest THEN 'different' END AS drift
    """
    return (
        compute_digests(local, "local")
        .join(compute_digests(remote, "remote"), list(FILE_PATH_COLUMNS), "full")
        .selectExpr(*FILE_PATH_COLUMNS, drift_sql, "local_bytes", "remote_bytes")
        .filter("drift IS NOT NULL")
    )


def merge_uploads(uploads: DataFrame, remote: DataFrame) -> DataFrame:
    """Return the remote store with ``uploads`` upserted by file path."""
    unchanged = remote.join(
        uploads.select(*FILE_PATH_COLUMNS), list(FILE_PATH_COLUMNS), "left_anti"
    )
    return uploads.unionByName(unchanged)


def build_upload_manifest(
    store: DataFrame, uploads: DataFrame, previous_store: DataFrame
) -> DataFrame:
    """List each path in ``store`` with its size, digest and action (kept, added or replaced)."""
    metadata_columns = ("bigint(length(content)) AS size_bytes", "md5(content) AS md5")
    source_dfs = [
        store.selectExpr(*FILE_PATH_COLUMNS, *metadata_columns),
        uploads.selectExpr(*FILE_PATH_COLUMNS, "true AS was_uploaded"),
        previous_store.selectExpr(*FILE_PATH_COLUMNS, "true AS was_there"),
    ]
    action_sql = """
        CASE WHEN count(was_uploaded) = 0 THEN 'kept'
             WHEN count(was_there) = 0 THEN 'added' ELSE 'replaced' END AS action
    """
    return (
        union_all(source_dfs)
        .groupBy(*FILE_PATH_COLUMNS)
        .agg(
            expr(action_sql),
            expr("max(size_bytes) AS size_bytes"),
            expr("max(md5) AS md5"),
        )
    )
