"""Client summaries that are updated incrementally, without rescanning history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor

from watchbook.operators import sketches, status
from watchbook.operators.clients import get_key_occurrences
from watchbook.operators.frames import union_all
from watchbook.schema import KEY
from watchbook.sources.lake import build_file_date_filter
from watchbook.sources.stored_table import StoredTable
from watchbook.workspace import materialize


class StatusSnapshot:
    """A snapshot table with one row per client that has a watch or listing."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = StoredTable(spark, path, key=[KEY])

    def merge(self, inscription: DataFrame) -> DataFrame:
        """Upsert new inscription rows and return the changed records with their ``change_kind``.

        Only changed records are written. A record never reverts to an earlier state, so late or
        duplicate rows have no effect and the merge is idempotent.
        """
        if self._table.exists():
            return self._table.upsert(
                status.compute_status_upserts(self.read(), inscription)
            )
        current_status = status.compute_current_status(inscription)
        return self._table.replace(
            current_status.selectExpr("*", "'inserted' AS change_kind")
        )

    def read(self) -> DataFrame:
        """Return the current record for each client."""
        return self._table.read().drop("change_kind")


def refresh_client_sketches(
    sketch_table: StoredTable, inscription: DataFrame, consultation: DataFrame
) -> DataFrame:
    """Maintain one sketch of client keys per file date. Both feeds must be file scans.

    A day's sketch is rebuilt when the paths, sizes or modification times of its source files change,
    which detects backfills and overwrites at any date. Keys for other days are not read, and days
    archived from the feeds keep their sketches.
    """
    file_hash_expr = "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time)"
    feeds = (inscription, consultation)
    file_hashes = (
        feed.selectExpr("file_date", f"{file_hash_expr} AS file") for feed in feeds
    )
    fingerprints = (
        union_all(file_hashes)
        .distinct()
        .groupBy("file_date")
        .agg(bit_xor("file").alias("files"))
    )
    previous = sketch_table.read_before(None)
    stale_days = materialize(
        fingerprints.join(previous, fingerprints.columns, "left_anti")
        if previous
        else fingerprints
    )
    is_stale = build_file_date_filter([day for day, _ in stale_days.collect()])
    rebuilt = sketches.build_daily_client_sketches(
        get_key_occurrences(inscription, consultation).filter(is_stale)
    )
    unchanged = previous and previous.filter(f"NOT {is_stale}")
    return sketch_table.replace(
        union_all([rebuilt.join(stale_days, "file_date"), unchanged])
    )
