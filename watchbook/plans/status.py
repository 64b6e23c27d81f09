"""Queries on clients and their status."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from watchbook.jobs.snapshot import StatusSnapshot
from watchbook.operators import clients, feeds, lifecycle, status
from watchbook.plans.period import CURRENT_MONTH, LAST_COMPLETE_MONTH
from watchbook.schema import KEY
from watchbook.sources.stored_table import StoredTable
from watchbook.sources.tables import Tables
from watchbook.workspace import new_temp_folder


def _load_requests(tables: Tables) -> DataFrame:
    return tables["lookup_requests"].drop("received_at")


def status_as_of(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join each request to the client's register status as of the lookup date."""
    tables = Tables(spark, sf_dir)
    return status.status_as_of(
        _load_requests(tables), tables["inscription"], "request_id"
    )


def listing_as_of(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join each request to the client's latest listing as of the lookup date."""
    tables = Tables(spark, sf_dir)
    return status.listing_as_of(
        _load_requests(tables), tables["inscription"], "request_id"
    )


def watch_as_of(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join each request to the client's latest watch as of the lookup date."""
    tables = Tables(spark, sf_dir)
    return status.watch_as_of(
        _load_requests(tables), tables["inscription"], "request_id"
    )


def effective_status_as_of(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join each request to the client's status as of the lookup date, including delistings."""
    tables = Tables(spark, sf_dir)
    return lifecycle.effective_status_as_of(
        _load_requests(tables), tables["inscription"], tables["radiation"], "request_id"
    )


def lookup_answer_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the lookups whose recorded answer does not match the register."""
    tables = Tables(spark, sf_dir)
    return status.find_answer_mismatches(tables["consultation"], tables["inscription"])


def status_intervals(
    spark: SparkSession, sf_dir: str, out: str | None = None
) -> DataFrame:
    """Write each client's status validity intervals (SCD Type 2) for point-in-time joins."""
    intervals = status.status_intervals(Tables(spark, sf_dir)["inscription"])
    return StoredTable(
        spark, out or new_temp_folder(spark, "status-intervals")
    ).replace(intervals)


def register_snapshot_merge(
    spark: SparkSession,
    sf_dir: str,
    out: str | None = None,
    since: date = CURRENT_MONTH,
) -> DataFrame:
    """Snapshot client status from rows filed before ``since``, then merge in the later rows."""
    inscription = Tables(spark, sf_dir)["inscription"]
    snapshot = StatusSnapshot(spark, out or new_temp_folder(spark, "status-snapshot"))
    snapshot.merge(feeds.filter_filed_before(inscription, since))
    changes = snapshot.merge(inscription.filter(f"file_date >= DATE '{since}'"))
    merged = snapshot.read().join(changes.select(KEY, "change_kind"), KEY, "left")
    return merged.fillna({"change_kind": "unchanged"})


def client_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate each client's watches and listings into one row."""
    return clients.client_history(Tables(spark, sf_dir)["inscription"])


def known_clients(
    spark: SparkSession, sf_dir: str, before: date = CURRENT_MONTH
) -> DataFrame:
    """Return the clients with an incident or a lookup filed before the cutoff date."""
    tables = Tables(spark, sf_dir)
    return clients.get_known_clients(
        tables["inscription"], tables["consultation"], before
    )


def scan_history(
    spark: SparkSession, sf_dir: str, before: date = LAST_COMPLETE_MONTH
) -> DataFrame:
    """Load the watches and listings filed before the cutoff date.

    :meth:`watchbook.sources.lake.DayLake.history` reads the same rows from a lake of daily files.
    """
    history = feeds.filter_filed_before(Tables(spark, sf_dir)["inscription"], before)
    return feeds.get_register_events(history).select(
        KEY, "kind", "event_date", "type_incident", "date_surveillance", "file_date"
    )


def watch_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all watch events with a non-null watch date."""
    return feeds.get_watch_events(Tables(spark, sf_dir)["inscription"]).select(
        KEY, "date_surveillance"
    )


def listing_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all listing events with a non-null listing date."""
    return feeds.get_listing_events(Tables(spark, sf_dir)["inscription"]).select(
        KEY, "date_inscription", "type_incident", "date_surveillance"
    )
