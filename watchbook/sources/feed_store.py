"""Typed feed tables loaded incrementally from lakes of raw daily files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, expr, lit, md5, when

from watchbook.operators import ingest
from watchbook.operators.frames import from_tuples, union_all
from watchbook.operators.skew import LookupTable
from watchbook.schema import (
    FEED_FILE_KEY,
    FEEDS,
    FILE_PATH_COLUMNS,
    IS_FEED_FILE,
    ROW_COLUMNS,
    table_columns,
)
from watchbook.sources import raw_files, storage
from watchbook.sources.stored_table import StoredTable
from watchbook.workspace import materialize

_FILE_VERSION_KEY = (*FEED_FILE_KEY, "load")
_FILE_STAT_COLUMNS = ("file_size", "modified_at")


class RejectedFileError(ValueError):
    """Raised when a strict load encounters a file that cannot be fully parsed."""


class FeedStore:
    """One typed table per feed, a quarantine for rejected files and a per-file load log.

    All are partitions of one table, so a *load* commits rows and their log entries (*receipts*)
    atomically, and an interrupted load cannot lose or duplicate a file. A file's latest log entry
    determines which rows are visible: those from that load if it was accepted, otherwise none.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._table = StoredTable(spark, path, partition_by=["section"])
        self._copies = f"{self._table.path}/quarantine"

    def last_load(self) -> int | None:
        """Return the latest load number, or ``None`` if nothing has been loaded."""
        return self._table.last_number()

    def load(
        self, files: DataFrame, strict: bool = False, number: int | None = None
    ) -> DataFrame:
        """Load files that are new or whose content changed, and return their load log entries.

        With ``strict``, a rejected file fails the load before anything is written. ``number``
        identifies the micro-batch when loading from a stream.
        """
        return self._write(self._changed_bytes(files, strict), None, strict, number)

    def sync(self, files: DataFrame, strict: bool = False) -> DataFrame:
        """Like :meth:`load`, but also mark stored files missing from ``files`` as removed."""
        return self._write(
            self._changed_bytes(files, strict), self._gone(files), strict
        )

    def load_roots(self, *roots: str, strict: bool = False) -> DataFrame:
        """Like :meth:`load`, for lakes on disk. Files with unchanged size and mtime are not read."""
        return self._follow(roots, strict, lit(True), drop_gone=False)

    def sync_roots(
        self, *roots: str, strict: bool = False, chosen: Column | None = None
    ) -> DataFrame:
        """Like :meth:`sync`, for lakes on disk.

        Only affects files under ``roots`` that match the optional ``chosen`` predicate.
        """
        return self._follow(
            roots, strict, lit(True) if chosen is None else chosen, True
        )

    def lake_ids(self, roots: Sequence[str]) -> list[int]:
        """Return each root's stable lake ID, assigning and persisting IDs for new roots."""
        roots = [storage.qualify_path(self.spark, root) for root in roots]
        roots_table, id_by_root, id_sources = (
            StoredTable(self.spark, f"{self._table.path}/roots"),
            {},
            [],
        )
        if roots_table.exists():
            id_by_root = dict(
                roots_table.read().filter(col("root").isin(roots)).collect()
            )
            id_sources.append(roots_table.read())
        if new_roots := [
            root for root in dict.fromkeys(roots) if root not in id_by_root
        ]:
            id_sources += [self._receipts()] if self._table.exists() else []
            next_id = (
                union_all(id_sources).selectExpr("nvl(max(lake_id) + 1, 0)").first()[0]
                if id_sources
                else 0
            )
            new_ids = {root: lake_id for lake_id, root in enumerate(new_roots, next_id)}
            roots_table.append(
                from_tuples(self.spark, new_ids.items(), "root string, lake_id bigint")
            )
            id_by_root |= new_ids
        return [id_by_root[root] for root in roots]

    def _follow(
        self, roots: Sequence[str], strict: bool, chosen: Column, drop_gone: bool
    ) -> DataFrame:
        root_by_id = dict(zip(self.lake_ids(roots), roots))
        file_listing = raw_files.list_lakes(self.spark, root_by_id, FEEDS).files
        file_listing = file_listing.filter(IS_FEED_FILE).filter(chosen)
        changed_files = materialize(
            self._unlike_stored(file_listing, _FILE_STAT_COLUMNS, strict)
        )
        removed_files = self._gone(file_listing) if drop_gone else None
        removed_files = removed_files and removed_files.filter(
            col("lake_id").isin(list(root_by_id)) & chosen
        )
        load_log = self._write(
            raw_files.read_file_chunks(changed_files),
            removed_files,
            strict,
            listed=changed_files,
        )
        if not strict:
            self._copy_rejected(file_listing)
        return load_log

    def _copy_rejected(self, file_listing: DataFrame) -> None:
        """Copy rejected files to quarantine if their copy is missing or stale."""
        rejected = (
            self._as_listing().filter("reason IS NOT NULL").select(*FILE_PATH_COLUMNS)
        )
        folder_col = expr("concat(lake_id, '/', folder)")
        source_files = file_listing.join(rejected, list(FILE_PATH_COLUMNS)).withColumn(
            "folder", folder_col
        )
        join_keys = ["folder", "file_name", "file_size"]
        copies = raw_files.list_lakes(self.spark, [self._copies]).files
        copies = copies.selectExpr(*join_keys, "modified_at AS copied_at")
        joined = source_files.join(copies, join_keys, "left")
        files_to_copy = materialize(
            joined.filter("(copied_at > modified_at) IS NOT TRUE")
        )
        raw_files.copy_files(files_to_copy, self._copies).count()

    def _as_listing(self) -> DataFrame:
        return self.receipts().withColumnRenamed("feed", "folder")

    def _changed_bytes(self, files: DataFrame, strict: bool) -> DataFrame:
        hashed_files = files.filter(IS_FEED_FILE).withColumn("md5", md5("content"))
        return self._unlike_stored(hashed_files, ["md5"], strict).drop("md5")

    def _unlike_stored(
        self, files: DataFrame, compare_columns: Sequence[str], strict: bool
    ) -> DataFrame:
        """Return files that are new, need a retry or differ from the log in ``compare_columns``."""
        if not self._table.exists():
            return files
        is_processed = (
            "reason IS NULL" if strict else "md5 IS NOT NULL OR file_size IS NULL"
        )
        processed_files = (
            self._as_listing()
            .filter(is_processed)
            .select(*FILE_PATH_COLUMNS, *compare_columns)
        )
        return LookupTable(processed_files, processed_files.columns).onto(
            files, "left_anti"
        )

    def _gone(self, files: DataFrame) -> DataFrame | None:
        if not self._table.exists():
            return None
        return self._as_listing().join(
            files.select(*FILE_PATH_COLUMNS), list(FILE_PATH_COLUMNS), "left_anti"
        )

    def _write(
        self,
        files: DataFrame,
        removed_files: DataFrame | None,
        strict: bool,
        number: int | None = None,
        listed: DataFrame | None = None,
    ) -> DataFrame:
        """Append one load. ``listed`` holds the metadata of ``files`` without their content.

        An empty load is skipped unless it is the first or has an explicit ``number``.
        """
        removed_files = removed_files and removed_files.selectExpr(
            "lake_id", "folder AS feed", "file_name"
        )
        if number is None:
            number = self.last_load() + 1 if self._table.exists() else 0
            if number and union_all([listed or files, removed_files]).isEmpty():
                return self.receipts().limit(0)
        if strict:
            rejected = (
                ingest.find_rejected_files(files).orderBy(*FEED_FILE_KEY).limit(1)
            )
            if rejection := rejected.selectExpr(ingest.REJECTION_MESSAGE).first():
                raise RejectedFileError(rejection[0])
        tombstones = removed_files and removed_files.withColumn(
            "section", lit("removed")
        )
        entries = union_all([ingest.parse_rows_with_load_log(files), tombstones])
        appended = self._table.append(
            entries.withColumn("load", lit(number).cast("long")), number
        )
        return ingest.build_load_log(appended, "load").filter("NOT is_removed")

    def _receipts(self) -> DataFrame:
        return self._table.read().filter(f"section NOT IN {FEEDS}")

    def _versions(self, as_of_load: int | None = None) -> DataFrame:
        """Return the load log, optionally up to ``as_of_load``, flagging each file's latest entry."""
        log_entries = self._receipts().filter(
            "true" if as_of_load is None else f"load <= {as_of_load}"
        )
        latest_load = F.max("load").over(Window.partitionBy(*FEED_FILE_KEY))
        versions = ingest.build_load_log(log_entries, "load")
        return versions.withColumn("is_latest", latest_load == col("load"))

    def receipts(self, as_of_load: int | None = None) -> DataFrame:
        """Return the latest log entry for each stored file, whether accepted or rejected.

        With ``as_of_load``, return the entries that were current just after that load.
        """
        return (
            self._versions(as_of_load)
            .filter("is_latest AND NOT is_removed")
            .drop("is_latest")
        )

    def _current(self, rows: DataFrame) -> DataFrame:
        if self._receipts().filter("load > 0 OR piece > 0").isEmpty():
            return rows
        excluded_versions = self._versions().filter(
            "n_parsed > 0 AND (reason IS NOT NULL OR NOT is_latest)"
        )
        return LookupTable(
            excluded_versions.select(*_FILE_VERSION_KEY), _FILE_VERSION_KEY
        ).onto(rows, "left_anti")

    def feed(self, feed: str) -> DataFrame:
        """Return one feed's typed table, with each row's source file and record number."""
        rows = self._current(self._table.read().filter(f"section = '{feed}'"))
        return rows.select("lake_id", "file_name", "record_no", *table_columns(feed))

    def rows(self) -> DataFrame:
        """Return the current rows of all feeds."""
        rows = self._current(self._table.read().filter(f"section IN {FEEDS}"))
        return rows.select(*ingest.RECORD_COLUMNS)

    def quarantine(self) -> DataFrame:
        """Return the files whose latest version was rejected, with the rejection reason.

        For files loaded from a table, ``content`` holds the raw bytes. For files loaded from a
        lake root, ``copy`` is the URI of the quarantined copy in the store.
        """
        contents = (
            self._receipts()
            .filter("content IS NOT NULL")
            .select(*_FILE_VERSION_KEY, "content")
        )
        rejected = (
            self.receipts()
            .filter("reason IS NOT NULL")
            .join(contents, list(_FILE_VERSION_KEY), "left")
        )
        copy_uri = concat_ws("/", lit(self._copies), *FEED_FILE_KEY)
        copy_uri = when(expr("content IS NULL AND md5 IS NOT NULL"), copy_uri).alias(
            "copy"
        )
        return rejected.select(*ingest.REJECTION_COLUMNS, "content", copy_uri)

    def changes_since(self, load_number: int) -> DataFrame:
        """Return each file's change type and inserted and deleted row counts since a load.

        Rows are compared by value, so reordering or requoting records does not affect the counts.
        """
        before, after = (
            self.receipts(as_of_load).selectExpr(
                *FEED_FILE_KEY, f"struct(load, md5, n_rows) AS {alias}"
            )
            for as_of_load, alias in ((load_number, "before"), (None, "after"))
        )
        change_kind_sql = """
            CASE WHEN before IS NULL THEN 'added' WHEN after IS NULL THEN 'removed'
                 WHEN before.md5 <=> after.md5 THEN 'unchanged' ELSE 'changed' END AS change_kind
        """
        files = materialize(
            before.join(after, list(FEED_FILE_KEY), "full").selectExpr(
                "*", change_kind_sql
            )
        )
        files_to_diff = files.filter(
            "change_kind = 'changed' AND least(before.n_rows, after.n_rows) > 0"
        )
        unpivot_sql = "stack(2, before.load, false, after.load, true) AS (load, is_new)"
        unchanged_counts = (
            LookupTable(
                files_to_diff.selectExpr(*FEED_FILE_KEY, unpivot_sql), _FILE_VERSION_KEY
            )
            .onto(self._table.read().filter(f"section IN {FEEDS}"), "inner")
            .groupBy(*FEED_FILE_KEY, *ROW_COLUMNS)
            .agg(expr("least(count_if(is_new), count_if(NOT is_new)) AS n_kept"))
            .groupBy(*FEED_FILE_KEY)
            .agg(expr("sum(n_kept) AS n_kept"))
        )
        n_unchanged_sql = "if(change_kind = 'unchanged', after.n_rows, nvl(n_kept, 0))"
        return files.join(unchanged_counts, list(FEED_FILE_KEY), "left").selectExpr(
            *FEED_FILE_KEY,
            "change_kind",
            "nvl(before.n_rows, 0) AS n_before",
            "nvl(after.n_rows, 0) AS n_after",
            f"n_after - {n_unchanged_sql} AS n_inserted",
            f"n_before - {n_unchanged_sql} AS n_deleted",
        )
