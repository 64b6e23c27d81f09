"""Schedule promotions (watches that become listings) and delistings.

Operators that take ``key_cols`` use those columns to identify a client, so several lakes can be
scheduled in one job with ``key_cols=("lake_id", "cle_bdf")``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    date_add,
    datediff,
    expr,
    lead,
    lit,
)

from watchbook.functions import hashing
from watchbook.operators.feeds import (
    HAS_KEY,
    get_client_events,
    get_listing_events,
    get_watch_events,
)
from watchbook.operators.frames import filter_without_pushdown, union_all
from watchbook.policy import BYTE_ORDERS, DEFAULT_POLICY, Policy
from watchbook.schema import KEY, LISTED, PAYMENT


def schedule_promotions(
    watches: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Add the ``due_date`` on which each watch would be promoted."""
    delay = hashing.promotion_delay(KEY, policy)
    return watches.withColumn("due_date", date_add("date_surveillance", delay))


def select_for_delisting(
    listings: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Filter to the clients selected for delisting, using a deterministic sample by key."""
    return listings.filter(hashing.will_delist(KEY, policy))


def schedule_delistings(
    listings: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Add the ``due_date`` on which each listing would end."""
    delay = hashing.delisting_delay(KEY, policy)
    return listings.withColumn("due_date", date_add("date_inscription", delay))


def get_latest_watches(inscription: DataFrame) -> DataFrame:
    """Return the latest watch date for each client."""
    return (
        get_watch_events(inscription.filter(HAS_KEY))
        .groupBy(KEY)
        .agg(F.max("date_surveillance").alias("date_surveillance"))
    )


def _due_date_pushdown_filter(
    column: str, delay_range: tuple[int, int], start_date: date, end_date: date
) -> str:
    """Return an event date predicate that, unlike a due date filter, can be pushed down to the scan."""
    min_delay, max_delay = delay_range
    return f"{column} BETWEEN DATE '{start_date}' - {max_delay} AND DATE '{end_date}' - {min_delay}"


def promotion_calendar(
    inscription: DataFrame,
    start_date: date,
    end_date: date = date.max,
    policy: Policy = DEFAULT_POLICY,
    key_cols: Sequence[str] = (KEY,),
) -> DataFrame:
    """Return each client's latest watch if it is due in the range and before the client is listed."""
    event_filter = (
        f"date_surveillance >= DATE '{start_date}' - {policy.promotion_delay[1]}"
        f" OR date_inscription <= DATE '{end_date}'"
    )
    clients = (
        get_client_events(inscription.filter(event_filter))
        .groupBy(*key_cols)
        .agg(
            F.max("watched_on").alias("date_surveillance"),
            F.min("listed_on").alias("listed_on"),
        )
        .filter(
            _due_date_pushdown_filter(
                "date_surveillance", policy.promotion_delay, start_date, end_date
            )
        )
    )
    return (
        schedule_promotions(clients, policy)
        .filter(
            f"due_date BETWEEN DATE '{start_date}' AND least(DATE '{end_date}', listed_on - 1)"
        )
        .select(*key_cols, "date_surveillance", "due_date")
    )


def get_first_promotions(
    events: DataFrame,
    start_date: date,
    end_date: date,
    policy: Policy,
    key_cols: Sequence[str] = (KEY,),
) -> DataFrame:
    """Return each client's promotion as if a daily job ran from ``start_date`` through ``end_date``.

    A watch is promoted if, on its due date, it is neither superseded by a newer watch nor blocked
    by a listing. A promotion is itself a listing, so only a client's earliest one applies. This
    lets the whole range be computed in one pass instead of day by day.

    Args:
        events: The ``key_cols`` columns and three nullable dates: ``watched_on``; ``listed_on``,
            from which promotions are blocked; and ``superseded_before``, which excludes older
            watches for the whole range.

    Returns:
        The ``key_cols`` columns, ``date_surveillance``, ``due_date`` and the earliest ``listed_on``.
    """
    ordered_window = Window.partitionBy(*key_cols).orderBy("date_surveillance")
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    watches = (
        events.groupBy(*key_cols, expr("watched_on AS date_surveillance"))
        .agg(
            F.min("listed_on").alias("listed_on"),
            F.max("superseded_before").alias("floor"),
        )
        .withColumns(
            {
                "listed_on": F.min("listed_on").over(unbounded_window),
                "floor": F.max("floor").over(unbounded_window),
                "next_watch": lead("date_surveillance").over(ordered_window),
            }
        )
        .withColumn(
            "last_chance", expr(f"least(DATE '{end_date}', next_watch, listed_on - 1)")
        )
        .filter(
            "date_surveillance >= coalesce(floor, date_surveillance)"
            f" AND date_surveillance + {policy.promotion_delay[0]} <= last_chance"
        )
    )
    return (
        schedule_promotions(watches, policy)
        .filter(f"due_date BETWEEN DATE '{start_date}' AND last_chance")
        .groupBy(*key_cols)
        .agg(
            *[
                F.min(name).alias(name)
                for name in ("date_surveillance", "due_date", "listed_on")
            ]
        )
    )


def build_promotion_rows(
    due_watches: DataFrame, key_cols: Sequence[str] = (KEY,)
) -> DataFrame:
    """Convert due watches to ``inscription`` promotion rows."""
    return due_watches.selectExpr(
        *key_cols,
        f"'{LISTED}' AS statut",
        f"'{PAYMENT}' AS type_incident",
        "date_surveillance",
        "due_date AS date_inscription",
        "due_date AS file_date",
    )


def get_due_promotions(
    inscription: DataFrame,
    due_date: date,
    policy: Policy = DEFAULT_POLICY,
    key_cols: Sequence[str] = (KEY,),
) -> DataFrame:
    """Return the ``inscription`` rows for promotions due exactly on ``due_date``."""
    return build_promotion_rows(
        promotion_calendar(inscription, due_date, due_date, policy, key_cols), key_cols
    )


def delisting_calendar(
    inscription: DataFrame,
    start_date: date,
    end_date: date = date.max,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return listings that end in the inclusive date range. Keeps duplicates and needs no shuffle."""
    listings = get_listing_events(inscription).filter(
        _due_date_pushdown_filter(
            "date_inscription", policy.delisting_delay, start_date, end_date
        )
    )
    will_delist = hashing.will_delist(KEY, policy)
    return filter_without_pushdown(
        schedule_delistings(listings, policy).withColumn("ends", will_delist),
        f"ends AND due_date BETWEEN DATE '{start_date}' AND DATE '{end_date}'",
        *inscription.columns,
        "due_date",
    )


def due_delistings(
    inscription: DataFrame,
    start_date: date,
    end_date: date,
    policy: Policy = DEFAULT_POLICY,
    key_cols: Sequence[str] = (KEY,),
) -> DataFrame:
    """Return the ``radiation`` rows due from ``start_date`` through ``end_date``."""
    return delisting_calendar(inscription, start_date, end_date, policy).selectExpr(
        *key_cols,
        "date_inscription",
        "due_date AS date_radiation",
        "type_incident",
        "due_date AS file_date",
    )


def missed_promotions(
    inscription: DataFrame,
    end_date: date,
    policy: Policy = DEFAULT_POLICY,
    key_cols: Sequence[str] = (KEY,),
) -> DataFrame:
    """Return each client's earliest promotion that was due by ``end_date`` but not recorded."""
    events = get_client_events(inscription).selectExpr(
        "*", "date(NULL) AS superseded_before"
    )
    missed = get_first_promotions(events, date.min, end_date, policy, key_cols)
    return missed.withColumnRenamed("listed_on", "listed_later")


def missed_delistings(
    inscription: DataFrame,
    radiation: DataFrame,
    end_date: date,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return the listings due to end by ``end_date`` that have no matching delisting.

    ``day_unfiled`` flags those due on a day for which the delisting feed has no rows.
    """
    listing_keys = (KEY, "date_inscription")
    events = union_all(
        [
            get_listing_events(inscription).selectExpr(*listing_keys, "false AS ended"),
            radiation.selectExpr(*listing_keys, "true AS ended"),
        ]
    )
    listings = (
        events.filter(
            f"date_inscription <= DATE '{end_date}' - {policy.delisting_delay[0]}"
        )
        .groupBy(*listing_keys)
        .agg(F.max("ended").alias("ended"))
    )
    active_listings = filter_without_pushdown(listings, "NOT ended", *listing_keys)
    overdue = schedule_delistings(
        select_for_delisting(active_listings, policy), policy
    ).filter(f"due_date <= DATE '{end_date}'")
    # One row per calendar day, so the broadcast does not grow with the data.
    file_dates = radiation.selectExpr(
        "file_date AS due_date", "true AS filed"
    ).distinct()
    return overdue.join(broadcast(file_dates), "due_date", "left").selectExpr(
        *listing_keys, "due_date", "filed IS NULL AS day_unfiled"
    )


def _get_byte_order_policies(policy: Policy) -> list[Policy]:
    return [replace(policy, byte_order=order) for order in BYTE_ORDERS]


def _distinct_keys(df: DataFrame) -> DataFrame:
    # Projections collapsed into the aggregate would each recompute the hash digest.
    return filter_without_pushdown(df.select(KEY).distinct(), HAS_KEY)


def build_key_schedule(df: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Return each client's delays and delisting decision, with one row per byte order."""
    return union_all(
        _distinct_keys(df)
        .withColumns(
            {
                "byte_order": lit(variant.byte_order),
                "promotion_delay": hashing.promotion_delay(KEY, variant),
                "delisting_bucket": hashing.delisting_bucket(KEY, variant),
            }
        )
        .withColumn(
            "will_delist", hashing.is_delisted_bucket(col("delisting_bucket"), variant)
        )
        .withColumn("delisting_delay", hashing.delisting_delay(KEY, variant))
        for variant in _get_byte_order_policies(policy)
    )


def measure_byte_order_drift(
    df: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Count clients by promotion date shift and delisting decision across the two byte orders."""
    big_endian, little_endian = _get_byte_order_policies(policy)
    shift_days = hashing.promotion_delay(KEY, little_endian) - hashing.promotion_delay(
        KEY, big_endian
    )
    client_drift = _distinct_keys(df).select(
        shift_days.alias("shift_days"),
        hashing.will_delist(KEY, big_endian).alias("delisted_big"),
        hashing.will_delist(KEY, little_endian).alias("delisted_little"),
    )
    return client_drift.groupBy(*client_drift.columns).agg(
        count("*").alias("n_clients")
    )


def audit_delisting_schedule(
    radiation: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Count the delistings that match each byte order's schedule, per ``file_date``."""
    actual_delay = datediff("date_radiation", "date_inscription")
    match_flags = [
        (
            hashing.will_delist(KEY, variant)
            & (hashing.delisting_delay(KEY, variant) == actual_delay)
        )
        .eqNullSafe(True)
        .alias(variant.byte_order)
        for variant in _get_byte_order_policies(policy)
    ]
    return (
        radiation.select("file_date", *match_flags)
        .groupBy("file_date")
        .agg(
            expr("count_if(big AND NOT little) AS n_big_only"),
            expr("count_if(little AND NOT big) AS n_little_only"),
            expr("count_if(big AND little) AS n_both"),
            expr("count_if(NOT big AND NOT little) AS n_neither"),
        )
        .selectExpr(
            "*",
            "CASE WHEN n_big_only > n_little_only THEN 'big'"
            " WHEN n_big_only < n_little_only THEN 'little' ELSE 'unclear' END AS byte_order",
        )
    )
