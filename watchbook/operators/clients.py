"""Client-level views of the register: known clients, history, status changes and key quality."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    expr,
    lag,
    rank,
    row_number,
    spark_partition_id,
    when,
)

from watchbook.functions.keys import is_well_formed, repaired_key
from watchbook.operators.feeds import (
    HAS_KEY,
    get_client_events,
    filter_filed_before,
    stack_feeds,
)
from watchbook.operators.skew import (
    SLICE,
    HotKeys,
    prefilter_by_keys,
    salted_join,
    get_task_count,
)
from watchbook.schema import KEY, LISTED, UNLISTED, WATCHED
from watchbook.workspace import materialize

_ANSWERS_BY_SEVERITY = f"array{(UNLISTED, WATCHED, LISTED)}"


def get_key_occurrences(inscription: DataFrame, consultation: DataFrame) -> DataFrame:
    """Return each key occurrence with its ``file_date``. Delistings do not make a client known."""
    return inscription.selectExpr(KEY, "file_date", "false AS is_lookup").unionByName(
        consultation.selectExpr(KEY, "file_date", "true AS is_lookup")
    )


def get_known_clients(
    inscription: DataFrame, consultation: DataFrame, cutoff_date: date
) -> DataFrame:
    """Return clients seen before ``cutoff_date``, with their first-seen date and source feeds."""
    return (
        filter_filed_before(get_key_occurrences(inscription, consultation), cutoff_date)
        .filter(HAS_KEY)
        .groupBy(KEY)
        .agg(
            expr("min(file_date) AS first_seen"),
            expr("bool_or(NOT is_lookup) AS in_register"),
            expr("bool_or(is_lookup) AS looked_up"),
        )
    )


def known_client_share(inscription: DataFrame, consultation: DataFrame) -> DataFrame:
    """Compute the daily share of lookups for clients that were already known.

    A client is known from the day of an incident, or from the day after a lookup. Incidents sort
    before same-day lookups, so only lookups ranked first are for new clients. Ranking takes one
    shuffle. Hot keys are salted and ranked on their daily totals instead.
    """

    def build_window(*partition_columns: str) -> WindowSpec:
        return Window.partitionBy(*partition_columns).orderBy("file_date", "is_lookup")

    occurrences = get_key_occurrences(inscription, consultation)
    hot_keys = HotKeys.of([KEY], occurrences)
    window = build_window(KEY, SLICE)
    salt = F.hash("file_date", spark_partition_id())
    totals = (
        occurrences.withColumn(SLICE, when(hot_keys.is_sliced(), salt).otherwise(0))
        # Rows are sorted without pre-aggregation, so use more partitions to keep each one small.
        .repartition(2 * get_task_count(occurrences), KEY, SLICE)
        .withColumns({"rank": rank().over(window), "number": row_number().over(window)})
        .withColumn("is_hot", expr(HAS_KEY) & hot_keys.is_sliced())
        .groupBy(
            "is_hot",
            expr(f"if(is_hot, {KEY}, '') AS hot_key"),
            "file_date",
            "is_lookup",
        )
        .agg(
            expr("count(*) AS n"),
            expr(f"count_if({HAS_KEY} AND rank > 1) AS n_known"),
            expr(f"count_if({HAS_KEY} AND number = 1) AS n_new"),
        )
    )
    return (
        totals.withColumn(
            "is_first", rank().over(build_window("is_hot", "hot_key")) == 1
        )
        .filter("is_lookup")
        .groupBy("file_date")
        .agg(
            expr("sum(n) AS n_lookups"),
            expr("sum(if(is_hot, if(is_first, 0, n), n_known)) AS n_known"),
            expr("sum(if(is_hot, int(is_first), n_new)) AS n_new_clients"),
        )
        .selectExpr("*", "n_known / n_lookups AS known_share")
    )


def client_history(inscription: DataFrame) -> DataFrame:
    """Return each client's watches and listings as two sorted strings, including duplicates.

    Identical events are counted before the shuffle and only expanded in the final string.
    """
    entry_expr = """
        if(kind = 'watch', string(event_date), concat_ws(
            '|', event_date, coalesce(type_incident, ''), coalesce(string(date_surveillance), '')
        )) AS entry
    """

    def build_history_expr(kind: str) -> str:
        entries = (
            f"sort_array(collect_list(if(kind = '{kind}', struct(entry, n), NULL)))"
        )
        repeat_entry = "e -> e.entry || repeat(';' || e.entry, int(e.n) - 1)"
        return f"array_join(transform({entries}, {repeat_entry}), ';')"

    return (
        get_client_events(inscription)
        .groupBy(KEY, "kind", expr(entry_expr))
        .agg(expr("count(*) AS n"))
        .groupBy(KEY)
        .agg(
            expr("sum(if(kind = 'watch', n, 0)) AS n_watches"),
            expr("sum(if(kind = 'listing', n, 0)) AS n_listings"),
            expr(f"{build_history_expr('watch')} AS watches"),
            expr(f"{build_history_expr('listing')} AS listings"),
        )
    )


def status_transitions(consultation: DataFrame) -> DataFrame:
    """Summarize transitions in clients' most severe daily status between successive lookup days."""
    window = Window.partitionBy(KEY).orderBy("date_consultation")
    transitions = (
        consultation.filter(f"{HAS_KEY} AND date_consultation IS NOT NULL")
        .groupBy(KEY, "date_consultation")
        .agg(
            expr(f"int(max(array_position({_ANSWERS_BY_SEVERITY}, statut))) AS to_rank")
        )
        .filter("to_rank > 0")
        .withColumns(
            {
                "from_rank": lag("to_rank").over(window),
                "gap": datediff(
                    "date_consultation", lag("date_consultation").over(window)
                ),
            }
        )
        .filter("from_rank IS NOT NULL")
    )
    return (
        transitions.groupBy(KEY, "from_rank", "to_rank")
        .agg(expr("count(*) AS n"), expr("sum(gap) AS days"))
        .groupBy("from_rank", "to_rank")
        .agg(
            expr("sum(n) AS n"),
            expr("count(*) AS n_clients"),
            expr("sum(days) AS days"),
        )
        .selectExpr(
            f"element_at({_ANSWERS_BY_SEVERITY}, from_rank) AS from_statut",
            f"element_at({_ANSWERS_BY_SEVERITY}, to_rank) AS to_statut",
            "n AS n_transitions",
            "n_clients",
            "days / n AS avg_gap_days",
            "to_rank < from_rank AS backwards",
        )
    )


def find_malformed_keys(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Find keys that are not valid pseudonyms and flag those in the register once repaired."""
    key = col(KEY)
    malformed = materialize(
        stack_feeds(feeds)
        .filter(~is_well_formed(key))
        .groupBy("feed", KEY)
        .agg(expr("count(*) AS n_rows"))
        .withColumn("repaired_key", repaired_key(key))
    )
    register = feeds["inscription"].selectExpr(
        f"{KEY} AS repaired_key", "true AS found"
    )
    registered_keys = prefilter_by_keys(
        register, malformed, ["repaired_key"]
    ).distinct()
    return salted_join(malformed, registered_keys, ["repaired_key"]).selectExpr(
        "feed", KEY, "n_rows", "repaired_key", "found IS NOT NULL AS in_register"
    )
