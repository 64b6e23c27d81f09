"""Update the register incrementally by building all three feeds for a day or a date range."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from watchbook.operators import schedule, status
from watchbook.operators.feeds import (
    HAS_KEY,
    get_client_events,
    filter_filed_before,
    build_incident_rows,
    stack_feeds,
)
from watchbook.operators.frames import union_all
from watchbook.operators.skew import prefilter_by_keys
from watchbook.policy import DEFAULT_POLICY, Policy
from watchbook.schema import KEY, LISTED, PAYMENT, table_columns
from watchbook.workspace import materialize


def build_inscription_rows(
    history: DataFrame,
    admissions: DataFrame,
    start_date: date,
    end_date: date,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Build a date range's ``inscription`` rows: promotions, direct listings and new watches."""
    history = filter_filed_before(history, start_date)
    incidents = build_incident_rows(
        admissions.filter(
            f"date_incident BETWEEN DATE '{start_date}' AND DATE '{end_date}'"
        )
        .select("admission_id", KEY, "type_incident", "date_incident")
        .distinct()
    )
    if start_date == end_date:
        return schedule.get_due_promotions(history, start_date, policy).unionByName(
            incidents
        )

    # An existing watch is visible from the start date, even if future-dated, so it supersedes older
    # watches for the whole range. An admission is filed after that day's promotions, so it only
    # blocks later ones.
    existing_events = (
        get_client_events(history)
        .filter(
            f"watched_on >= DATE '{start_date}' - {policy.promotion_delay[1]} OR kind = 'listing'"
        )
        .selectExpr(KEY, "watched_on", "listed_on", "watched_on AS superseded_before")
    )
    new_events = get_client_events(incidents).selectExpr(
        KEY, "watched_on", "listed_on + 1 AS listed_on"
    )
    due = schedule.get_first_promotions(
        union_all([existing_events, new_events]), start_date, end_date, policy
    )
    return schedule.build_promotion_rows(due).unionByName(incidents)


def build_feed_rows(
    history: DataFrame,
    admissions: DataFrame,
    requests: DataFrame,
    start_date: date,
    end_date: date,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Build the union of all feeds' rows from ``start_date`` through ``end_date``.

    The result matches processing each day sequentially, but takes a small, fixed number of shuffles
    regardless of the range length. Transitions due before ``start_date`` are not backfilled.

    Args:
        history: The ``inscription`` feed; only rows filed before ``start_date`` are used.
        admissions: Declared incidents, delivered at least once.
        requests: Lookup requests, delivered at least once. Their results reflect same-day
            admissions but not same-day promotions.
    """
    events = materialize(
        build_inscription_rows(history, admissions, start_date, end_date, policy)
    )
    return add_delistings_and_lookups(
        history, events, requests, start_date, end_date, policy
    )


def add_delistings_and_lookups(
    history: DataFrame,
    events: DataFrame,
    requests: DataFrame,
    start_date: date,
    end_date: date,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Union a date range's ``inscription`` rows with its delistings and lookup results."""
    history = filter_filed_before(history, start_date).select(
        *table_columns("inscription")
    )
    is_promotion = f"statut = '{LISTED}' AND type_incident = '{PAYMENT}'"
    register = history.selectExpr("*", "0 AS days_hidden").unionByName(
        events.selectExpr("*", f"if({is_promotion}, 1, 0) AS days_hidden")
    )
    lookups = requests.select("request_id", KEY, "date_consultation").filter(
        f"{HAS_KEY} AND date_consultation BETWEEN DATE '{start_date}' AND DATE '{end_date}'"
    )
    lookup_results = status.status_as_of(
        lookups,
        prefilter_by_keys(register, lookups, [KEY]),
        "request_id",
        "event_date + days_hidden",
    )
    return stack_feeds(
        {
            "consultation": lookup_results.selectExpr(
                "*", "date_consultation AS file_date"
            ),
            "inscription": events,
            "radiation": schedule.due_delistings(
                register, start_date, end_date, policy
            ),
        }
    )
