"""A data lake of daily files in CSV or Parquet, chosen by the caller regardless of data size.

Empty days are stored explicitly to distinguish them from days that were never written.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Callable, Collection, Mapping
from datetime import date
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from watchbook.days import ONE_DAY, parse_file_date
from watchbook.functions.dates import file_date
from watchbook.operators import audit, ingest
from watchbook.operators.feeds import nullify_non_feed_columns
from watchbook.operators.frames import from_tuples, union_all
from watchbook.schema import (
    FEEDS,
    IS_FEED_FILE,
    ROW_COLUMNS,
    STATUS_HEADER,
    build_schema_ddl,
    table_columns,
)
from watchbook.sources import raw_files, storage
from watchbook.sources.day_writer import write_csv_days
from watchbook.sources.feed_store import FeedStore
from watchbook.sources.stored_table import StoredTable
from watchbook.workspace import get_cache_folder

_STACKED_COLUMNS = ("feed", "file_date", *ROW_COLUMNS)


def build_file_date_filter(days: Collection[date]) -> str:
    """Build a SQL predicate matching rows whose ``file_date`` is in ``days``."""
    literals = ", ".join(f"DATE '{day}'" for day in days)
    return f"file_date IN ({literals})" if days else "false"


def build_feed_day_grid(spark: SparkSession, days: Collection[date]) -> DataFrame:
    """Return one row per ``feed`` for each of ``days``."""
    return from_tuples(spark, product(FEEDS, days), "feed string, file_date date")


class DailyLake(ABC):
    """Base class for reading and writing complete daily partitions of the three feeds."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = storage.qualify_path(spark, root)

    @abstractmethod
    def _days(self, feed: str) -> Collection[date]:
        """Return the dates that have been written for a feed."""

    @abstractmethod
    def _scan(self, feeds: Collection[str], first: date, last: date) -> DataFrame:
        """Read the union of ``feeds`` without opening files outside the date range."""

    @abstractmethod
    def write(
        self,
        rows: DataFrame,
        required: DataFrame | None = None,
        day_sizes: Mapping[date, int] | None = None,
    ) -> DataFrame:
        """Overwrite every (feed, day) partition present in ``rows`` or ``required``.

        ``day_sizes`` holds optional row counts per day, which can avoid a shuffle but do not affect
        the output. Returns ``n_rows`` and ``size_bytes`` for each feed and day.
        """

    def filed(self) -> dict[date, list[str]]:
        """Return the feeds present for each day."""
        feeds_by_day = defaultdict(list)
        for feed in FEEDS:
            for day in self._days(feed):
                feeds_by_day[day].append(feed)
        return dict(feeds_by_day)

    def read(
        self, feed: str, first: date = date.min, last: date = date.max
    ) -> DataFrame:
        """Read a feed's rows with their ``file_date``. A missing feed returns no rows."""
        return self._scan([feed], first, last).select(*table_columns(feed))

    def history(self, feed: str, before: date) -> DataFrame:
        """Read a feed's rows whose ``file_date`` is strictly earlier than ``before``."""
        return self.read(feed, last=before - ONE_DAY)

    def read_stacked(self, first: date = date.min, last: date = date.max) -> DataFrame:
        """Read all three feeds into one DataFrame."""
        return self._scan(FEEDS, first, last).select(*_STACKED_COLUMNS)

    def read_days(self, days: Collection[date]) -> DataFrame:
        """Read all three feeds for the given days into one DataFrame."""
        date_range = min(days, default=date.max), max(days, default=date.min)
        return self.read_stacked(*date_range).filter(build_file_date_filter(days))

    def write_days(self, rows: DataFrame, days: Collection[date]) -> DataFrame:
        """Overwrite all three feeds for each of ``days`` with that day's ``rows``."""
        return self.write(
            rows.filter(build_file_date_filter(days)),
            build_feed_day_grid(self.spark, days),
        )


class CsvLake(DailyLake):
    """The exchange format: ``<root>/<feed>/yyyy-MM-dd.csv``, in UTF-8 with a header and CRLF.

    Fields are read by position, and empty strings read back as null. A zero-byte file yields no
    rows, while an undated file or a malformed record raises an error.

    Args:
        status_heading: Header name for the status column in new files.
        history_folder: Location of the typed cache for :meth:`history`. Defaults to the workspace.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        status_heading: str = STATUS_HEADER,
        history_folder: str | None = None,
    ):
        super().__init__(spark, root)
        self.status_heading = status_heading
        self._history_folder = history_folder

    def _names(self, feed: str) -> list[str]:
        entries = storage.list_folder(storage.join(self.root, feed))
        return [
            name
            for name, entry in entries.items()
            if entry.is_file and name.endswith(".csv")
        ]

    def _days(self, feed: str) -> Collection[date]:
        days = {name: parse_file_date(name) for name in self._names(feed)}
        return [day for name, day in days.items() if day and name == f"{day}.csv"]

    def _require_dates(self, feeds: Collection[str]) -> None:
        for feed in feeds:
            if undated := sorted(
                name for name in self._names(feed) if not parse_file_date(name)
            ):
                raise ValueError(
                    f"{self.root}/{feed} holds files without a date: {undated}"
                )

    def _pieces(self, feeds: Collection[str], first: date, last: date) -> DataFrame:
        listing = raw_files.list_lakes(self.spark, [self.root], feeds).files
        return raw_files.read_file_chunks(
            listing.filter(IS_FEED_FILE).filter(_is_nonempty_in_range(first, last))
        )

    def _scan(self, feeds: Collection[str], first: date, last: date) -> DataFrame:
        self._require_dates(feeds)
        return ingest.parse_rows_strict(self._pieces(feeds, first, last))

    def history(self, feed: str, before: date) -> DataFrame:
        """Read a feed's history from a typed cache, ingesting only new and changed files."""
        self._require_dates([feed])
        cache_folder = self._history_folder or get_cache_folder(
            self.spark, "history", self.root
        )
        store = FeedStore(self.spark, f"{cache_folder}/{feed}")
        file_filter = (col("folder") == feed) & _is_nonempty_in_range(
            date.min, before - ONE_DAY
        )
        store.sync_roots(self.root, strict=True, chosen=file_filter)
        (lake_id,) = store.lake_ids([self.root])
        history_df = store.feed(feed).filter(
            f"lake_id = {lake_id} AND file_date < DATE '{before}'"
        )
        return history_df.select(*table_columns(feed))

    def write(
        self,
        rows: DataFrame,
        required: DataFrame | None = None,
        day_sizes: Mapping[date, int] | None = None,
    ) -> DataFrame:
        write_stats = write_csv_days(
            self.root, rows, required, self.status_heading, day_sizes=day_sizes
        )
        return write_stats.withColumnRenamed("folder", "feed")

    def measure(self, day: date) -> DataFrame:
        """Compute each feed's row count and size in bytes from the files stored for ``day``."""
        return (
            audit.file_stats(self._pieces(FEEDS, day, day))
            .filter(f"file_name = '{day}.csv'")
            .select("feed", "file_date", "n_rows", "size_bytes")
        )


def _is_nonempty_in_range(first: date, last: date) -> Column:
    """Build a predicate matching non-empty files dated within the inclusive range."""
    lower, upper = (expr(f"DATE '{day}'") for day in (first, last))
    return file_date(col("file_name")).between(lower, upper) & (col("file_size") > 0)


class ParquetLake(DailyLake):
    """A Parquet table partitioned by feed and day, for lakes that only Spark reads.

    Large days are read and written in parallel. Writes are atomic across all their days, and each
    day is read from the latest table version that contains it.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._table = StoredTable(spark, self.root, partition_by=["feed", "file_date"])

    def _days(self, feed: str) -> dict[date, str]:
        folders = (
            f"{version_folder}/feed={feed}" for version_folder in self._table.folders()
        )
        return {
            day: f"{folder}/{name}"
            for folder in folders
            for name in storage.list_folder(folder)
            if (day := parse_file_date(name.removeprefix("file_date=")))
        }

    def _scan(self, feeds: Collection[str], first: date, last: date) -> DataFrame:
        return self._partitions(feeds, lambda day: first <= day <= last)

    def read_days(self, days: Collection[date]) -> DataFrame:
        return self._partitions(FEEDS, lambda day: day in days)

    def _partitions(
        self, feeds: Collection[str], date_filter: Callable[[date], bool]
    ) -> DataFrame:
        partitions = (
            partition for feed in feeds for partition in self._days(feed).items()
        )
        if not (folders := [folder for day, folder in partitions if date_filter(day)]):
            return from_tuples(self.spark, [], build_schema_ddl(_STACKED_COLUMNS))
        reader = self.spark.read.schema(
            f"{build_schema_ddl(_STACKED_COLUMNS)}, is_row boolean, edition string"
        )
        stored_df = reader.option("basePath", self.root).parquet(*folders)
        return stored_df.filter("is_row").select(*_STACKED_COLUMNS)

    def write(
        self,
        rows: DataFrame,
        required: DataFrame | None = None,
        day_sizes: Mapping[date, int] | None = None,
    ) -> DataFrame:
        # Spark skips empty partitions, so required days get a placeholder row that readers drop.
        output_df = union_all(
            [nullify_non_feed_columns(rows).withColumn("is_row", lit(True)), required]
        )
        stored_df = self._table.append(output_df.hint("rebalance", "feed", "file_date"))
        by_file = stored_df.groupBy(
            "feed", "file_date", "_metadata.file_path", "_metadata.file_size"
        )
        return (
            by_file.agg(expr("count(is_row) AS n_rows"))
            .groupBy("feed", "file_date")
            .agg(expr("sum(n_rows) AS n_rows"), expr("sum(file_size) AS size_bytes"))
        )
