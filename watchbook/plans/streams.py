"""Queries that run a streaming job over all available files and return its stored output.

Rerunning a query with the same ``out`` processes only the files that arrived since the last run.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from watchbook.plans.period import LAST_INBOX_DAY, RUN_DAY
from watchbook.sources.lake import CsvLake
from watchbook.sources.tables import Tables
from watchbook.streaming.answers import LookupAnswers
from watchbook.streaming.clients import ClientStatus, DelistingMatch
from watchbook.streaming.files import FileIngest, LakeGaps
from watchbook.streaming.monitors import OverdueWatches, RequestVolume, RuleMonitor
from watchbook.streaming.register import DailyRegister
from watchbook.workspace import new_temp_folder

BYTES_PER_BATCH = 256 * 2**30


def _read_batched_streams(
    spark: SparkSession, sf_dir: str, *names: str
) -> list[DataFrame]:
    """Read tables as streams that commit a large backlog in size-limited micro-batches."""
    return [Tables(spark, sf_dir).stream(name, BYTES_PER_BATCH) for name in names]


def stream_daily_register(
    spark: SparkSession,
    sf_dir: str,
    out: str | None = None,
    first: date = RUN_DAY,
    last: date = LAST_INBOX_DAY,
    complete: bool = False,
) -> DataFrame:
    """Build the daily register rows for a date range from the admission and request streams.

    Finalized days are written to ``<out>/lake``. Days that may still receive input stay open and
    return provisional rows, unless ``complete`` is set. A run without ``out`` cannot be resumed,
    so it finalizes those days too.
    """
    output_dir = out or new_temp_folder(spark, "daily-register")
    input_streams = _read_batched_streams(
        spark, sf_dir, "admissions", "lookup_requests"
    )
    history = Tables(spark, sf_dir)["inscription"]
    lake = CsvLake(spark, f"{output_dir}/lake")
    job = DailyRegister(*input_streams, history, lake, output_dir, first, last)
    if complete or not out:
        job.stage()
        job.close_through(last)
    else:
        job.drain()
    return job.rows_through(last)


def stream_lookup_answers(
    spark: SparkSession, sf_dir: str, out: str | None = None, complete: bool = False
) -> DataFrame:
    """Answer each request once, using the register and the incidents received by its arrival time.

    Answers that an in-flight admission could change are returned but not persisted, unless
    ``complete`` is set or there is no ``out`` to resume from.
    """
    input_streams = _read_batched_streams(
        spark, sf_dir, "lookup_requests", "admissions"
    )
    register = Tables(spark, sf_dir)["inscription"]
    job = LookupAnswers(
        *input_streams, register, out or new_temp_folder(spark, "lookup-answers")
    )
    if complete or not out:
        job.stage()
        job.flush()
    else:
        job.drain()
    return job.answers(provisional=True)


def stream_client_status(
    spark: SparkSession, sf_dir: str, out: str | None = None
) -> DataFrame:
    """Maintain one current status row per client from watches, listings and delistings."""
    input_streams = _read_batched_streams(spark, sf_dir, "inscription", "radiation")
    job = ClientStatus(*input_streams, out or new_temp_folder(spark, "client-status"))
    job.drain()
    return job.clients.read()


def stream_delisting_match(
    spark: SparkSession, sf_dir: str, out: str | None = None
) -> DataFrame:
    """Match on-schedule delistings to their listings as both feeds arrive."""
    input_streams = _read_batched_streams(spark, sf_dir, "inscription", "radiation")
    job = DelistingMatch(
        *input_streams, out or new_temp_folder(spark, "delisting-match")
    )
    job.drain()
    return job.confirmed.read()


def stream_overdue_watches(
    spark: SparkSession, sf_dir: str, out: str | None = None
) -> DataFrame:
    """Alert on each watch whose deadline passes without a listing or a newer watch."""
    (inscription,) = _read_batched_streams(spark, sf_dir, "inscription")
    job = OverdueWatches(inscription, out or new_temp_folder(spark, "overdue-watches"))
    job.drain()
    return job.alerts.read()


def stream_rule_monitor(
    spark: SparkSession, sf_dir: str, out: str | None = None
) -> DataFrame:
    """Maintain daily counts of lookups that violate a validation rule."""
    (consultation,) = _read_batched_streams(spark, sf_dir, "consultation")
    job = RuleMonitor(consultation, out or new_temp_folder(spark, "rule-monitor"))
    job.drain()
    return job.counts.read()


def stream_request_volume(
    spark: SparkSession, sf_dir: str, out: str | None = None
) -> DataFrame:
    """Maintain hourly request counts, deduplicating redelivered messages."""
    (requests,) = _read_batched_streams(spark, sf_dir, "lookup_requests")
    job = RequestVolume(requests, out or new_temp_folder(spark, "request-volume"))
    job.drain()
    return job.hours.read()


def stream_file_ingest(
    spark: SparkSession, sf_dir: str, out: str | None = None
) -> DataFrame:
    """Ingest daily files as they arrive and maintain totals per lake and feed."""
    (files,) = _read_batched_streams(spark, sf_dir, "lake_files")
    job = FileIngest(files, out or new_temp_folder(spark, "file-ingest"))
    job.drain()
    return job.totals.read()


def stream_lake_gaps(
    spark: SparkSession, sf_dir: str, out: str | None = None
) -> DataFrame:
    """Track each feed's missing date ranges as files arrive."""
    (files,) = _read_batched_streams(spark, sf_dir, "lake_files")
    job = LakeGaps(files, out or new_temp_folder(spark, "lake-gaps"))
    job.drain()
    return job.open_gaps()
