"""Streaming jobs that ingest raw files and detect gaps in the feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from watchbook.functions.dates import calendar_gaps
from watchbook.operators import audit, ingest
from watchbook.operators.skew import prefilter_by_keys
from watchbook.schema import IS_FEED_FILE
from watchbook.sources.feed_store import FeedStore
from watchbook.streaming.base import AggregatingJob, StreamJob


class FileIngest(StreamJob):
    """Loads each incoming file into the typed ``store`` once and maintains ``totals`` per feed."""

    def __init__(self, files_df: DataFrame, folder: str):
        super().__init__(files_df.filter(IS_FEED_FILE), folder)
        self.store = FeedStore(self.spark, f"{self.folder}/feeds")
        self.totals = self._table("totals", key=["lake_id", "feed"])

    def _process(self, batch_df: DataFrame, number: int) -> None:
        loaded_df = self.store.load(batch_df, number=number)
        affected_receipts_df = prefilter_by_keys(
            self.store.receipts(), loaded_df, self.totals.key
        )
        self.totals.upsert(ingest.compute_load_totals(affected_receipts_df), number)


class LakeGaps(AggregatingJob):
    """Tracks open calendar gaps per feed. A late file shortens, splits or closes a gap.

    The aggregation state for a feed is its set of file dates. All gaps for a feed are stored in one
    row, so the next upsert of that row removes any gap that has closed.
    """

    def __init__(self, files_df: DataFrame, folder: str):
        gaps_df = (
            audit.select_readable_files(files_df)
            .groupBy("lake_id", "feed")
            .agg(expr("sort_array(collect_set(file_date)) AS days"))
            .select("lake_id", "feed", calendar_gaps("days").alias("gaps"))
        )
        super().__init__(gaps_df, folder)
        self._feeds = self._table("gaps", key=["lake_id", "feed"])

    def _process(self, batch_df: DataFrame, number: int) -> None:
        self._feeds.upsert(batch_df, number)

    def open_gaps(self) -> DataFrame:
        """Return one row per range of consecutive missing days in each feed."""
        return (
            self._feeds.read()
            .selectExpr("lake_id", "feed", "inline(gaps)")
            .selectExpr("*", "datediff(gap_end, gap_start) + 1 AS n_days")
        )
