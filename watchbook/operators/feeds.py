"""Feed transformations: event extraction, feed unions, CSV encoding and type casting."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, expr, lit, nullif, raise_error, when

from watchbook.functions.dates import parse_iso_date
from watchbook.functions.feed_records import encode_csv_record
from watchbook.operators.frames import union_all
from watchbook.schema import (
    FEED_COLUMNS,
    FEEDS,
    KEY,
    LISTED,
    OVER_INDEBTED,
    PAYMENT,
    ROW_COLUMNS,
    WATCHED,
    column_type,
    is_date_column,
)

# Check the status too, because a listing row can also have a watch date.
IS_WATCH = f"(statut = '{WATCHED}' AND date_surveillance IS NOT NULL)"
IS_LISTING = f"(statut = '{LISTED}' AND date_inscription IS NOT NULL)"
HAS_KEY = f"{KEY} IS NOT NULL"
EXPLODE_FEEDS = f"explode(array{FEEDS}) AS feed"


def stack_feeds(feeds: Mapping[str, DataFrame], *extra_columns: str) -> DataFrame:
    """Union feeds, selecting ``feed``, ``file_date``, the row columns and ``extra_columns``."""

    def align_schema(feed: str, df: DataFrame) -> DataFrame:
        present = set(df.columns)
        columns = [
            c if c in present else f"{column_type(c)}(NULL) AS {c}" for c in ROW_COLUMNS
        ]
        return df.selectExpr(f"'{feed}' AS feed", "file_date", *columns, *extra_columns)

    return union_all(align_schema(feed, df) for feed, df in feeds.items())


def nullify_non_feed_columns(df: DataFrame) -> DataFrame:
    """Set columns to null in stacked rows whose feed schema does not include them."""

    def mask_column(name: str) -> Column:
        feeds = [feed for feed in FEEDS if name in FEED_COLUMNS[feed]]
        return when(col("feed").isin(feeds), col(name)).alias(name)

    return df.select("feed", "file_date", *map(mask_column, ROW_COLUMNS))


def filter_filed_before(df: DataFrame, day: date) -> DataFrame:
    """Return rows with a ``file_date`` before ``day``, regardless of their event dates."""
    return df.filter(f"file_date < DATE '{day}'")


def get_watch_events(inscription: DataFrame) -> DataFrame:
    """Return watch events, including duplicates."""
    return inscription.filter(IS_WATCH)


def get_listing_events(inscription: DataFrame) -> DataFrame:
    """Return listing events, including duplicates."""
    return inscription.filter(IS_LISTING)


def get_register_events(inscription: DataFrame) -> DataFrame:
    """Return watch and listing events with ``kind`` and ``event_date`` columns added."""
    return inscription.filter(f"{IS_WATCH} OR {IS_LISTING}").selectExpr(
        "*",
        f"if(statut = '{WATCHED}', 'watch', 'listing') AS kind",
        f"if(statut = '{WATCHED}', date_surveillance, date_inscription) AS event_date",
    )


def get_client_events(inscription: DataFrame) -> DataFrame:
    """Return events with a client key, setting ``watched_on`` or ``listed_on`` to their date."""
    return get_register_events(inscription.filter(HAS_KEY)).selectExpr(
        "*",
        "if(kind = 'watch', event_date, NULL) AS watched_on",
        "if(kind = 'listing', event_date, NULL) AS listed_on",
    )


def build_incident_rows(incidents: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert declared incidents to ``inscription`` rows filed on ``date_incident``.

    A missed payment becomes a watch and over-indebtedness becomes a direct listing. Other types,
    and incidents with a null key or date, are dropped. ``extra_columns`` are passed through.
    """
    is_payment = f"type_incident = '{PAYMENT}'"
    return incidents.filter(
        f"{HAS_KEY} AND date_incident IS NOT NULL AND type_incident IN {(PAYMENT, OVER_INDEBTED)}"
    ).selectExpr(
        KEY,
        f"if({is_payment}, '{WATCHED}', '{LISTED}') AS statut",
        "type_incident",
        f"if({is_payment}, date_incident, NULL) AS date_surveillance",
        f"if({is_payment}, NULL, date_incident) AS date_inscription",
        "date_incident AS file_date",
        *extra_columns,
    )


def compact_events(inscription: DataFrame, radiation: DataFrame) -> DataFrame:
    """Deduplicate register rows, adding their first and last file dates and occurrence count.

    Lookups are excluded because identical lookups are separate events.
    """
    return (
        stack_feeds({"inscription": inscription, "radiation": radiation})
        .groupBy("feed", *[name for name in ROW_COLUMNS if name != "date_consultation"])
        .agg(
            expr("min(file_date) AS first_file_date"),
            expr("max(file_date) AS last_file_date"),
            expr("count(*) AS n_copies"),
        )
    )


def encode_rows(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Serialize stacked feed rows to the CSV format expected by the lake's readers."""
    return df.select(
        "feed", "file_date", encode_csv_record().alias("line"), *extra_columns
    )


def decode_rows(raw_df: DataFrame, strict: bool = True) -> DataFrame:
    """Cast string columns to their feed types, converting empty strings to null.

    An invalid ``yyyy-MM-dd`` date fails the job. With ``strict=False`` it becomes null instead,
    and the row is flagged in an added ``has_bad_date`` column.
    """
    empty = lit("")
    columns, bad_date_flags = {}, []
    for name in (column for column in raw_df.columns if column in ROW_COLUMNS):
        text = columns[name] = nullif(col(name), empty)
        if is_date_column(name):
            parsed = parse_iso_date(col(name))
            bad_date_flags.append(text.isNotNull() & parsed.isNull())
            error = raise_error(concat(lit(f"{name} is not a yyyy-MM-dd date: "), text))
            columns[name] = (
                when(bad_date_flags[-1], error).otherwise(parsed) if strict else parsed
            )
    if not strict:
        columns["has_bad_date"] = reduce(lambda a, b: a | b, bad_date_flags, lit(False))
    return raw_df.withColumns(columns)
