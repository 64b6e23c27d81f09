"""Client lifecycle analysis, from watch to listing to delisting.

Unlike the status reported by the register, a client's *state* accounts for delistings: a client
whose latest listing has ended is ``RADIE`` until listed again. Events are first aggregated to one
row per client and day, so window partition sizes are bounded by the number of calendar days.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lead, product, when

from watchbook.functions.dates import first_date, pack_dates, unpack_second_date
from watchbook.operators.as_of import aggregate_as_of
from watchbook.operators.feeds import HAS_KEY, get_client_events, get_listing_events
from watchbook.operators.frames import build_calendar, union_all
from watchbook.operators.skew import HotKeys
from watchbook.schema import (
    DELISTED,
    KEY,
    LISTED,
    OVER_INDEBTED,
    PAYMENT,
    UNLISTED,
    WATCHED,
)

STATES = (WATCHED, LISTED, DELISTED)


def aggregate_client_days(inscription: DataFrame, radiation: DataFrame) -> DataFrame:
    """Aggregate events to one row per client and ``day``, using a union to avoid a join.

    ``watched_on`` and ``listed_on`` equal ``day`` if that event occurred, and the two flags give
    the listings' incident types. ``ended_on`` is the earliest delisting of that day's listings.
    """
    events = get_client_events(inscription).selectExpr(
        KEY,
        "event_date AS day",
        "watched_on",
        "listed_on",
        f"kind = 'listing' AND type_incident <=> '{PAYMENT}' AS is_payment",
        f"kind = 'listing' AND type_incident <=> '{OVER_INDEBTED}' AS is_over_indebted",
    )
    delistings = radiation.filter(
        f"{HAS_KEY} AND date_inscription IS NOT NULL AND date_radiation IS NOT NULL"
    ).selectExpr(KEY, "date_inscription AS day", "date_radiation AS ended_on")
    max_columns = ("watched_on", "listed_on", "is_payment", "is_over_indebted")
    return (
        union_all([events, delistings])
        .groupBy(KEY, "day")
        .agg(
            *[F.max(name).alias(name) for name in max_columns],
            F.min("ended_on").alias("ended_on"),
        )
    )


def effective_status_as_of(
    requests: DataFrame,
    inscription: DataFrame,
    radiation: DataFrame,
    once_per: str | None = None,
) -> DataFrame:
    """Add the client's ``state`` and ``state_since`` as of each request's ``date_consultation``."""
    timeline = aggregate_client_days(inscription, radiation).select(
        KEY, "day", "watched_on", pack_dates("listed_on", "ended_on").alias("listing")
    )
    aggregations = {"watched_on": F.max("watched_on"), "listing": F.max("listing")}
    hot_keys = HotKeys.of([KEY], requests)
    return (
        aggregate_as_of(
            requests,
            timeline,
            hot_keys,
            "date_consultation",
            aggregations,
            once_per=once_per,
        )
        .withColumns(
            {
                "listed_on": first_date("listing"),
                "ended_on": unpack_second_date("listing"),
            }
        )
        .selectExpr(
            *requests.columns,
            f"""CASE WHEN ended_on <= date_consultation THEN '{DELISTED}'
                     WHEN listed_on IS NOT NULL THEN '{LISTED}'
                     WHEN watched_on IS NOT NULL THEN '{WATCHED}'
                     ELSE '{UNLISTED}' END AS state""",
            "if(ended_on <= date_consultation, ended_on, coalesce(listed_on, watched_on))"
            " AS state_since",
        )
    )


def build_state_periods(inscription: DataFrame, radiation: DataFrame) -> DataFrame:
    """Build each client's ``state`` history as ``[valid_from, valid_to)`` periods.

    ``valid_to`` is null for the current period. Periods have no gaps or overlaps, and consecutive
    periods may have the same state.
    """
    client_window = Window.partitionBy(KEY).orderBy("day")
    return (
        aggregate_client_days(inscription, radiation)
        .withColumn("listings_so_far", count("listed_on").over(client_window))
        .filter(
            "listed_on IS NOT NULL OR (watched_on IS NOT NULL AND listings_so_far = 0)"
        )
        .withColumns(
            {
                "until": lead("day").over(client_window),
                "ends": expr("if(ended_on IS NULL, NULL, greatest(ended_on, day))"),
            }
        )
        .selectExpr(
            KEY,
            f"""stack(3,
                '{WATCHED}', if(listed_on IS NULL, day, NULL), until,
                '{LISTED}', listed_on, least(ends, until),
                '{DELISTED}', if(listed_on IS NULL, NULL, ends), until
            ) AS (state, valid_from, valid_to)""",
        )
        .filter(
            "valid_from IS NOT NULL AND (valid_to IS NULL OR valid_from < valid_to)"
        )
    )


def count_daily_states(
    inscription: DataFrame, radiation: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Count watched, listed and delisted clients at the end of each day in the date range.

    Each period contributes +1 on its start date and -1 on its end date. A running sum of these
    deltas gives the daily totals without exploding each client into one row per day.
    """
    deltas = (
        build_state_periods(inscription, radiation)
        .selectExpr("state", "stack(2, valid_from, 1, valid_to, -1) AS (day, change)")
        .filter(f"day <= DATE '{end_date}'")
        .selectExpr(
            f"greatest(day, DATE '{start_date}') AS stock_date", "state", "change"
        )
    )
    count_columns = dict(zip(STATES, ("n_watched", "n_listed", "n_delisted")))
    daily_deltas = (
        union_all(
            [
                deltas,
                build_calendar(
                    inscription.sparkSession, start_date, end_date, "stock_date"
                ),
            ]
        )
        .groupBy("stock_date")
        .agg(
            *[
                expr(f"sum(if(state = '{s}', change, 0)) AS {n}")
                for s, n in count_columns.items()
            ]
        )
    )
    running_window = Window.orderBy("stock_date")
    return daily_deltas.withColumns(
        {name: F.sum(name).over(running_window) for name in count_columns.values()}
    )


def count_monthly_transitions(
    inscription: DataFrame, radiation: DataFrame, start_month: date, end_month: date
) -> DataFrame:
    """Count clients by month-end ``state`` and ``next_state`` one month later.

    Clients at the end of the final month are counted with a null ``next_state``.
    """

    def to_month_index(date_expr: str) -> str:
        return f"(year({date_expr}) * 12 + month({date_expr}))"

    start_index, end_index = (
        to_month_index(f"DATE '{month}'") for month in (start_month, end_month)
    )
    return (
        build_state_periods(inscription, radiation)
        .selectExpr(
            KEY,
            "state",
            f"greatest({to_month_index('valid_from')}, {start_index}) AS from_month",
            f"least({to_month_index('valid_to')} - 1, {end_index}) AS to_month",
        )
        .filter("from_month <= to_month")
        .withColumn(
            "after", lead("state").over(Window.partitionBy(KEY).orderBy("from_month"))
        )
        .selectExpr(
            "state",
            "stack(2, state, to_month - from_month, after, 1) AS (next_state, n)",
        )
        .groupBy("state", "next_state")
        .agg(F.sum("n").alias("n_clients"))
    )


def project_states(transitions: DataFrame, months: int) -> DataFrame:
    """Project client counts per state from the final month using a Markov chain.

    ``transitions`` is the output of :func:`count_monthly_transitions`.
    """

    def sum_clients(condition: str) -> str:
        return f"double(coalesce(sum(n_clients) FILTER (WHERE {condition}), 0))"

    def estimate_probability(source: str, target: str) -> str:
        transition_count = sum_clients(
            f"state = '{source}' AND next_state = '{target}'"
        )
        source_total = sum_clients(f"state = '{source}' AND next_state IS NOT NULL")
        return f"coalesce(try_divide({transition_count}, {source_total}), {float(source == target)}D)"

    initial_counts = ", ".join(
        sum_clients(f"state = '{state}' AND next_state IS NULL") for state in STATES
    )
    transition_matrix = ", ".join(
        f"array({', '.join(estimate_probability(s, target) for s in STATES)})"
        for target in STATES
    )
    next_counts = """
        transform(chances_into, chances -> aggregate(
            zip_with(element_at(path, -1), chances, (n, p) -> n * p), 0D, (a, b) -> a + b))
    """
    return (
        transitions.selectExpr(
            f"array({initial_counts}) AS today",
            f"array({transition_matrix}) AS chances_into",
        )
        .selectExpr(
            f"""posexplode(aggregate(
                array_repeat(0, {months}), CAST(array(today) AS array<array<double>>),
                (path, month) -> array_append(path, {next_counts}))) AS (step, clients)"""
        )
        .selectExpr(
            "step",
            f"inline(arrays_zip(array{STATES}, clients)) AS (state, expected_clients)",
        )
    )


def watch_cohort_funnel(inscription: DataFrame, radiation: DataFrame) -> DataFrame:
    """Compute promotion and delisting funnel metrics by the month of each client's first watch."""
    promotion = when(
        expr("is_payment AND day > first_watch"), pack_dates("day", "ended_on")
    )
    client_milestones = (
        aggregate_client_days(
            inscription, radiation.filter("date_radiation > date_inscription")
        )
        .withColumn("first_watch", F.min("watched_on").over(Window.partitionBy(KEY)))
        .filter("first_watch IS NOT NULL")
        .groupBy(KEY, "first_watch")
        .agg(F.min(promotion).alias("promotion"))
        .withColumns(
            {
                "promoted_on": first_date("promotion"),
                "ended_on": unpack_second_date("promotion"),
            }
        )
    )
    return client_milestones.groupBy(expr("trunc(first_watch, 'month') AS cohort")).agg(
        expr("count(*) AS n_watched"),
        expr("count(promoted_on) AS n_promoted"),
        expr("count(ended_on) AS n_delisted"),
        expr("try_divide(count(ended_on), count(promoted_on)) AS delisting_rate"),
        expr("avg(datediff(promoted_on, first_watch)) AS avg_days_to_promotion"),
        expr("avg(datediff(ended_on, promoted_on)) AS avg_days_to_delisting"),
    )


def delisting_survival(
    inscription: DataFrame, radiation: DataFrame, end_date: date, max_age: int
) -> DataFrame:
    """Compute the Kaplan-Meier survival curve of listings by age in days, per incident type.

    Listings still active on ``end_date`` are right-censored at that date.
    """
    listings = aggregate_client_days(
        get_listing_events(inscription).filter(
            f"date_inscription <= DATE '{end_date}'"
        ),
        radiation.filter(
            f"date_radiation BETWEEN date_inscription + 1 AND DATE '{end_date}'"
        ),
    ).selectExpr(
        f"stack(2, '{PAYMENT}', is_payment, '{OVER_INDEBTED}', is_over_indebted)"
        " AS (type_incident, is_case)",
        f"least(datediff(coalesce(ended_on, DATE '{end_date}'), day), {max_age + 1}) AS duration",
        "ended_on",
    )
    duration_counts = (
        listings.filter("is_case")
        .groupBy("type_incident", "duration")
        .agg(count("*").alias("n_cases"), count("ended_on").alias("n_endings"))
    )
    risk_table = (
        duration_counts.selectExpr("*", f"explode(sequence(1, {max_age})) AS age_days")
        .groupBy("type_incident", "age_days")
        .agg(
            expr("sum(if(duration >= age_days, n_cases, 0)) AS n_at_risk"),
            expr("sum(if(duration = age_days, n_endings, 0)) AS n_ended"),
        )
    )
    conditional_survival = expr("1 - coalesce(try_divide(n_ended, n_at_risk), 0)")
    running_window = Window.partitionBy("type_incident").orderBy("age_days")
    return risk_table.withColumn(
        "survival", product(conditional_survival).over(running_window)
    )
