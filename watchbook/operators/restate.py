"""Restate past days by recomputing their promotions, delistings and lookup answers from history.

Unlike admissions and requests, filed rows can have a date that differs from their file date. Rows
are therefore treated as bitemporal: comparisons use both the event date and the date the row
became visible in the register.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_first, expr, lit

from watchbook.functions.dates import pack_dates
from watchbook.operators import schedule
from watchbook.operators.feeds import get_client_events, stack_feeds
from watchbook.operators.frames import union_all
from watchbook.operators.skew import salted_join, get_task_count
from watchbook.operators.status import with_answer
from watchbook.policy import DEFAULT_POLICY, Policy
from watchbook.schema import KEY, LISTED, PAYMENT, table_columns
from watchbook.workspace import materialize, scratch_table

_LOOKUP_KEYS = (KEY, "date_consultation", "file_date")
_COPIES_PER_BATCH = 1000


def _recompute_promotions(
    inscription: DataFrame, start_date: date, end_date: date, policy: Policy
) -> DataFrame:
    """Return each client's earliest due promotion, since the resulting listing blocks later ones."""
    newest_first = Window.partitionBy(KEY).orderBy(
        desc_nulls_first("date_surveillance")
    )
    listings_and_newer_watches = newest_first.rowsBetween(Window.unboundedPreceding, -1)
    # The last day before an event starts blocking the promotion of an older watch.
    last_unblocked_date = "greatest(file_date, listed_on - 1)"
    watches = (
        get_client_events(inscription)
        .groupBy(KEY, expr("watched_on AS date_surveillance"))
        .agg(
            expr("min(file_date) AS filed"),
            expr(f"min({last_unblocked_date}) AS harmless_through"),
        )
        .withColumn(
            "last_chance", F.min("harmless_through").over(listings_and_newer_watches)
        )
    )
    min_due_date = f"greatest(DATE '{start_date}', filed + 1)"
    max_due_date = f"least(DATE '{end_date}', last_chance)"
    due_watches = (
        schedule.schedule_promotions(watches, policy)
        .filter(f"due_date BETWEEN {min_due_date} AND {max_due_date}")
        .groupBy(KEY)
        .agg(*[F.min(name).alias(name) for name in ("date_surveillance", "due_date")])
    )
    return schedule.build_promotion_rows(due_watches)


def _replicate_rows(df: DataFrame) -> DataFrame:
    """Repeat each row ``n_copies`` times, spreading batches of copies across tasks to avoid skew."""
    return (
        df.selectExpr(
            "*", f"explode(sequence(n_copies, 1, -{_COPIES_PER_BATCH})) AS n_left"
        )
        .drop("n_copies")
        .repartition(get_task_count(df), *_LOOKUP_KEYS, "n_left")
        .selectExpr(
            "*", f"explode(sequence(1, least(n_left, {_COPIES_PER_BATCH}))) AS copy"
        )
        .drop("n_left", "copy")
    )


def _answers(consultation: DataFrame, register: DataFrame) -> DataFrame:
    """Answer each lookup from events on or before its date that were visible on its ``file_date``.

    Lookups and events are deduplicated first, so the work per client is bounded by the distinct
    dates rather than the row count.
    """
    listing = pack_dates("listed_on", "date_surveillance").alias("listing")
    timelines = (
        get_client_events(register)
        .groupBy(KEY, "event_date", "watched_on", listing)
        .agg(expr("min(known_from) AS known_from"))
        .groupBy(KEY)
        .agg(
            expr(
                "collect_list(struct(event_date, known_from, watched_on, listing)) AS events"
            )
        )
    )
    distinct_lookups = materialize(
        consultation.groupBy(*_LOOKUP_KEYS).agg(expr("count(*) AS n_copies"))
    )
    visible_events = """
        filter(events, event -> event.event_date <= date_consultation
                                AND event.known_from <= file_date) AS seen
    """
    latest_events = (
        "array_max(seen.watched_on) AS watch",
        "array_max(seen.listing) AS listing",
    )
    answers = (
        salted_join(distinct_lookups, timelines, [KEY])
        .selectExpr(*distinct_lookups.columns, visible_events)
        .selectExpr(*distinct_lookups.columns, *latest_events)
    )
    return with_answer(_replicate_rows(answers))


def restated(
    history: DataFrame,
    filed_rows: DataFrame,
    start_date: date,
    end_date: date,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return the stacked rows for a date range as if each day had been restated in order.

    Each day's payment listings and delistings are replaced by those due on that day. Its other
    ``inscription`` rows are retained, even if malformed. Its lookup answers are recomputed from
    the rows filed before that day plus the day's own retained rows.

    Args:
        history: The ``inscription`` rows filed before ``start_date``.
        filed_rows: The stacked rows filed from ``start_date`` through ``end_date``.
    """
    is_promotion = f"(statut = '{LISTED}' AND type_incident = '{PAYMENT}')"
    non_promotions = filed_rows.filter(
        f"feed = 'inscription' AND {is_promotion} IS NOT TRUE"
    )
    retained_rows = scratch_table(
        history.unionByName(non_promotions.select(*table_columns("inscription")))
    )
    promotions = materialize(
        _recompute_promotions(retained_rows, start_date, end_date, policy)
    )
    register = retained_rows.selectExpr("*", "file_date AS known_from").unionByName(
        promotions.selectExpr("*", "file_date + 1 AS known_from")
    )
    calendar = schedule.delisting_calendar(register, start_date, end_date, policy)
    delistings = calendar.filter("file_date < due_date")
    due_date = col("due_date")
    return stack_feeds(
        {
            "consultation": _answers(
                filed_rows.filter("feed = 'consultation'"), register
            ),
            "inscription": retained_rows.filter(
                f"file_date >= DATE '{start_date}'"
            ).unionByName(promotions),
            "radiation": delistings.select(
                KEY, "date_inscription", "type_incident", due_date
            ).withColumns({"date_radiation": due_date, "file_date": due_date}),
        }
    )


def corrections(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each distinct row whose count changed, with ``n_before`` and ``n_after``."""
    return (
        union_all([before, after.withColumn("is_new", lit(True))])
        .groupBy(*before.columns)
        .agg(
            expr("count_if(is_new IS NULL) AS n_before"),
            expr("count(is_new) AS n_after"),
        )
        .filter("n_before != n_after")
    )
