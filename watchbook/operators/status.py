"""Point-in-time, historical and current client status in the register.

A lookup's answer is the client's latest listing, even when a watch is newer, falling back to the
latest watch. Delistings never change this answer; :mod:`watchbook.operators.lifecycle` handles
them. Ties between listings on the same day are broken by the latest watch date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, lead, when

from watchbook.functions.dates import first_date, pack_dates, unpack_second_date
from watchbook.operators.as_of import aggregate_as_of
from watchbook.operators.feeds import (
    HAS_KEY,
    get_client_events,
    get_listing_events,
    get_watch_events,
)
from watchbook.operators.skew import HotKeys, prefilter_by_keys
from watchbook.schema import FEED_COLUMNS, KEY, LISTED, PAYMENT, UNLISTED, WATCHED

ANSWER_COLUMNS = ("statut", "date_surveillance", "date_inscription")


def _get_latest_events(events: DataFrame, *group_by: Column | str) -> DataFrame:
    return events.groupBy(*group_by).agg(
        F.max("watched_on").alias("watch"),
        F.max(pack_dates("listed_on", "date_surveillance")).alias("listing"),
    )


def with_answer(df: DataFrame, prefix: str = "") -> DataFrame:
    """Replace a client's latest ``watch`` and packed ``listing`` with the three answer columns."""
    status = expr(
        f"CASE WHEN listing IS NOT NULL THEN '{LISTED}'"
        f" WHEN watch IS NOT NULL THEN '{WATCHED}' ELSE '{UNLISTED}' END"
    )
    watched_on = when(isnull("listing"), col("watch")).otherwise(
        unpack_second_date("listing")
    )
    answer_columns = zip(ANSWER_COLUMNS, (status, watched_on, first_date("listing")))
    return df.withColumns(
        {prefix + name: value for name, value in answer_columns}
    ).drop("watch", "listing")


def build_status_timeline(
    inscription: DataFrame, effective_date_sql: str = "event_date"
) -> DataFrame:
    """Return each event as a ``watch`` date or packed ``listing``, with its effective ``day``."""
    return get_client_events(inscription).select(
        KEY,
        expr(f"{effective_date_sql} AS day"),
        expr("watched_on AS watch"),
        pack_dates("listed_on", "date_surveillance").alias("listing"),
    )


def _get_latest_as_of(
    requests: DataFrame, timeline: DataFrame, once_per: str | None
) -> DataFrame:
    aggregates = {
        name: F.max(name) for name in timeline.columns if name not in (KEY, "day")
    }
    hot_keys = HotKeys.of([KEY], requests, timeline)
    return aggregate_as_of(
        requests, timeline, hot_keys, "date_consultation", aggregates, once_per=once_per
    )


def status_as_of(
    requests: DataFrame,
    inscription: DataFrame,
    once_per: str | None = None,
    effective_date_sql: str = "event_date",
) -> DataFrame:
    """Add the client's register status as of ``date_consultation`` to each request.

    Args:
        once_per: ID column used to deduplicate requests that may be delivered more than once.
        effective_date_sql: SQL expression for the date an event takes effect. Defaults to the
            event date.
    """
    timeline = build_status_timeline(inscription, effective_date_sql)
    return with_answer(_get_latest_as_of(requests, timeline, once_per))


def listing_as_of(
    requests: DataFrame, inscription: DataFrame, once_per: str | None = None
) -> DataFrame:
    """Add the latest listing dated on or before ``date_consultation``, with its incident type."""
    timeline = get_listing_events(inscription.filter(HAS_KEY)).selectExpr(
        KEY,
        "date_inscription AS day",
        "struct(date_inscription, date_surveillance, type_incident) AS listing",
    )
    return _get_latest_as_of(requests, timeline, once_per).select(
        *requests.columns,
        "listing.date_inscription",
        "listing.type_incident",
        "listing.date_surveillance",
    )


def watch_as_of(
    requests: DataFrame, inscription: DataFrame, once_per: str | None = None
) -> DataFrame:
    """Add the latest watch date and distinct watch count on or before ``date_consultation``."""
    timeline = (
        get_watch_events(inscription.filter(HAS_KEY))
        .select(KEY, "date_surveillance")
        .distinct()
        .selectExpr(KEY, "date_surveillance AS day", "date_surveillance AS watch")
    )
    aggregates = {"date_surveillance": F.max("watch"), "n_watches": count("watch")}
    hot_keys = HotKeys.of([KEY], requests)
    return aggregate_as_of(
        requests, timeline, hot_keys, "date_consultation", aggregates, once_per=once_per
    )


def find_answer_mismatches(
    consultation: DataFrame, inscription: DataFrame
) -> DataFrame:
    """Return the lookups whose recorded answer differs from the one recomputed from the register.

    The daily job answers lookups before its own promotions take effect, so a payment listing is
    expected in answers from the following day.
    """
    lookups = consultation.filter(
        f"{HAS_KEY} AND date_consultation IS NOT NULL"
    ).select(*FEED_COLUMNS["consultation"])
    effective_date_sql = (
        f"event_date + if(kind = 'listing' AND type_incident = '{PAYMENT}', 1, 0)"
    )
    latest = _get_latest_as_of(
        lookups, build_status_timeline(inscription, effective_date_sql), once_per=None
    )
    recomputed = with_answer(latest, "expected_")
    return recomputed.filter(
        " OR ".join(f"{c} IS DISTINCT FROM expected_{c}" for c in ANSWER_COLUMNS)
    )


def status_intervals(inscription: DataFrame) -> DataFrame:
    """Build an SCD Type 2 status history with one row per client and validity interval.

    ``valid_to`` is exclusive. Each listing date starts a new interval, as does each watch date
    before the first listing.
    """
    client_window = Window.partitionBy(KEY).orderBy("valid_from")
    changes = (
        _get_latest_events(
            get_client_events(inscription), KEY, expr("event_date AS valid_from")
        )
        .withColumn("listings_so_far", count("listing").over(client_window))
        .filter("listing IS NOT NULL OR listings_so_far = 0")
        .withColumn("valid_to", lead("valid_from").over(client_window))
    )
    return with_answer(changes).select(KEY, "valid_from", "valid_to", *ANSWER_COLUMNS)


def compute_current_status(inscription: DataFrame) -> DataFrame:
    """Compute one status row per client from all of the client's events, regardless of date.

    Each result row is itself a watch or a listing, so a previous result can replace its source
    rows in an incremental run.
    """
    return with_answer(_get_latest_events(get_client_events(inscription), KEY))


def compute_status_upserts(snapshot: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Compute the upserts from ``new_rows`` for a :func:`compute_current_status` snapshot."""
    existing = get_client_events(prefilter_by_keys(snapshot, new_rows, [KEY])).select(
        KEY,
        col("watched_on").alias("old_watch"),
        pack_dates("listed_on", "date_surveillance").alias("old_listing"),
    )
    upsert_condition = """
        CASE WHEN old_listing IS NOT NULL THEN listing > old_listing
             ELSE listing IS NOT NULL OR old_watch IS NULL OR watch > old_watch END
    """
    change_kind_sql = "if(old_watch IS NULL AND old_listing IS NULL, 'inserted', 'updated') AS change_kind"
    candidates = _get_latest_events(get_client_events(new_rows), KEY).join(
        existing, KEY, "left"
    )
    return with_answer(candidates.filter(upsert_condition)).selectExpr(
        KEY, *ANSWER_COLUMNS, change_kind_sql
    )
