"""Queries that move data between raw files and typed tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from watchbook.jobs import refile
from watchbook.operators import feeds, ingest
from watchbook.plans.period import LAST_FILED_DAY
from watchbook.sources.feed_store import FeedStore
from watchbook.sources.lake import CsvLake, ParquetLake
from watchbook.sources.stored_table import StoredTable
from watchbook.sources.tables import Tables
from watchbook.workspace import new_temp_folder


def ingest_lake(
    spark: SparkSession, sf_dir: str, out: str | None = None, strict: bool = False
) -> DataFrame:
    """Load raw files into typed feed tables, rejecting any file that does not fully parse."""
    store = FeedStore(spark, out or new_temp_folder(spark, "feeds"))
    store.load(Tables(spark, sf_dir).to_parse("lake_files"), strict)
    return store.rows()


def sync_typed_store(
    spark: SparkSession, sf_dir: str, out: str | None = None
) -> DataFrame:
    """Incrementally sync typed tables from the published snapshot to the current lake files."""
    tables = Tables(spark, sf_dir)
    store = FeedStore(spark, out or new_temp_folder(spark, "feeds"))
    if store.last_load() is None:
        store.load(tables.to_parse("published_files"))
    store.sync(tables.to_parse("lake_files"))
    return store.changes_since(0)


def ingest_rejections(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the files rejected during ingestion, with the reason for each."""
    return ingest.find_rejected_files(Tables(spark, sf_dir)["lake_files"])


def scan_feed_lenient(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse raw files into text rows, skipping lines with too few fields and ignoring extras."""
    return ingest.parse_text_rows_lenient(Tables(spark, sf_dir)["lake_files"])


def decode_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cast leniently parsed text rows to the feed schema and flag rows with malformed dates."""
    return feeds.decode_rows(scan_feed_lenient(spark, sf_dir), strict=False)


def encode_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Serialize each typed feed row as a CSV record."""
    return feeds.encode_rows(feeds.stack_feeds(Tables(spark, sf_dir).feeds()))


def export_daily_files(
    spark: SparkSession, sf_dir: str, out: str | None = None
) -> DataFrame:
    """Write the feed tables as a lake of daily CSV files, and return its manifest."""
    lake = CsvLake(spark, out or new_temp_folder(spark, "lake"))
    return refile.export_feeds(lake, Tables(spark, sf_dir).feeds())


def working_copy(tables: Tables, root: str | None = None) -> ParquetLake:
    """Return the Parquet lake at ``root``, initially seeded from the feed tables."""
    lake = ParquetLake(tables.spark, root or new_temp_folder(tables.spark, "lake"))
    refile.seed(lake, tables.feeds())
    return lake


def write_days_guarded(
    spark: SparkSession, sf_dir: str, out: str | None = None
) -> DataFrame:
    """Write reissued daily partitions to the lake, skipping days that already have a file."""
    tables = Tables(spark, sf_dir)
    return refile.add_days(working_copy(tables, out), tables["reissued_rows"])


def overwrite_days(
    spark: SparkSession, sf_dir: str, out: str | None = None
) -> DataFrame:
    """Overwrite the reissued daily partitions, leaving all others unchanged."""
    tables = Tables(spark, sf_dir)
    return refile.replace_days(working_copy(tables, out), tables["reissued_rows"])


def restate_later_days(
    spark: SparkSession,
    sf_dir: str,
    out: str | None = None,
    end_date: date = LAST_FILED_DAY,
) -> DataFrame:
    """Propagate reissued data to later days in ``<out>/lake``; return deleted and inserted rows."""
    tables = Tables(spark, sf_dir)
    out = out or new_temp_folder(spark, "restated")
    lake = working_copy(tables, f"{out}/lake")
    return refile.restate_days(
        lake, tables["reissued_rows"], end_date, f"{out}/corrections"
    )


def compact_feeds(
    spark: SparkSession, sf_dir: str, out: str | None = None
) -> DataFrame:
    """Deduplicate register rows and save them with their first and last file dates."""
    tables = Tables(spark, sf_dir)
    events_df = feeds.compact_events(tables["inscription"], tables["radiation"])
    return StoredTable(spark, out or new_temp_folder(spark, "compacted")).replace(
        events_df
    )
