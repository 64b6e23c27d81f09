"""Base classes for streaming jobs, handling table and checkpoint locations and query execution."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from watchbook.sources import storage
from watchbook.sources.stored_table import StoredTable

# Inbox rows arrive out of order: a row can be stored after others received over a week later.
GRACE_DAYS = 14

# Target number of staged rows per committed step. Affects restart granularity, not results.
ROWS_PER_STEP = 2 * 10**9


class StreamJob(ABC):
    """A streaming job that writes each micro-batch to stored tables under its batch number.

    Spark replays an unfinished batch with the same rows and number, and a stored table skips
    numbers it has already committed. Writes are therefore idempotent, and a job recreated on the
    same ``folder`` resumes exactly where it stopped.
    """

    def __init__(self, stream_df: DataFrame, folder: str):
        self.spark = stream_df.sparkSession
        self.folder = storage.qualify_path(self.spark, folder)
        self._stream = stream_df

    @abstractmethod
    def _process(self, batch_df: DataFrame, number: int) -> None:
        """Process one micro-batch and write its results."""

    def _table(
        self, name: str, key: Sequence[str] = (), partition_by: Sequence[str] = ()
    ) -> StoredTable:
        return StoredTable(self.spark, f"{self.folder}/{name}", key, partition_by)

    def _on_batch(self, batch_df: DataFrame, number: int) -> None:
        self._process(batch_df, number)

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query with ``every`` as its trigger interval, such as ``"5 minutes"``.

        Without an interval, the query processes all available input and stops.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self._stream.writeStream.outputMode("update")
            .foreachBatch(self._on_batch)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def drain(self) -> None:
        """Process all available input, then stop."""
        self.start().awaitTermination()


class AggregatingJob(StreamJob):
    """A job on a streaming aggregation, where each micro-batch holds the updated aggregates."""

    def _on_batch(self, batch_df: DataFrame, number: int) -> None:
        batch_df.persist()
        try:
            # Force evaluation: a replayed batch may skip all writes, but must still update state.
            batch_df.count()
            self._process(batch_df, number)
        finally:
            batch_df.unpersist()


class OrderedJob(StreamJob):
    """A job that requires chronological processing, although backlog files may be out of order.

    Micro-batches only stage their input, so they can be of any size. Once the whole backlog is
    staged, it is processed in date order, in separately committed steps.
    """

    _is_live = False

    @abstractmethod
    def _advance(self) -> None:
        """Process all staged rows that are ready. Must be idempotent."""

    def _on_batch(self, batch_df: DataFrame, number: int) -> None:
        super()._on_batch(batch_df, number)
        if self._is_live:
            self._advance()

    def start(self, every: str | None = None) -> StreamingQuery:
        """Drain the backlog, then start a query that processes staged rows after every batch."""
        self.drain()
        self._is_live = True
        return super().start(every)

    def stage(self) -> None:
        """Stage all available input without processing the staged rows."""
        self._is_live = False
        super().start().awaitTermination()

    def drain(self) -> None:
        self.stage()
        self._advance()


def compute_step_end_dates(staged_df: DataFrame, day: str, last: date) -> list[date]:
    """Return the end dates of consecutive date ranges of about ``ROWS_PER_STEP`` rows each.

    ``day`` is a SQL expression for a row's date. The final range always ends on ``last``.
    """
    counts_df = (
        staged_df.selectExpr(f"{day} AS day")
        .filter(f"day < DATE '{last}'")
        .groupBy("day")
        .count()
    )
    end_dates, n_rows = [], 0
    for end_date, count in sorted(counts_df.collect()):
        if (n_rows := n_rows + count) >= ROWS_PER_STEP:
            end_dates, n_rows = [*end_dates, end_date], 0
    return [*end_dates, last]
