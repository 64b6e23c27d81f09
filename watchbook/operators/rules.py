"""Validate the ten business rules that apply within and across feeds.

Rules are independent: a payment listing without any watch violates both R1 and R2, and a delisting
of an unlisted client violates both R5 and R6. Null keys and dates never match.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from watchbook.operators.as_of import aggregate_as_of
from watchbook.operators.feeds import (
    HAS_KEY,
    IS_LISTING,
    get_listing_events,
    get_watch_events,
)
from watchbook.operators.frames import union_all
from watchbook.operators.skew import HotKeys
from watchbook.policy import DEFAULT_POLICY, Policy
from watchbook.schema import KEY, LISTED, PAYMENT, WATCHED


class Rule(NamedTuple):
    """A business rule: the feed it applies to and a description of the requirement."""

    feed: str
    demand: str


RULES = {
    "R1": Rule("inscription", "a payment listing has a watch"),
    "R2": Rule(
        "inscription", "a payment listing follows a watch by the promotion delay"
    ),
    "R3": Rule("inscription", "a watch concerns a missed payment"),
    "R4": Rule("radiation", "a delisting is dated after its listing"),
    "R5": Rule("radiation", "a delisted client has a listing"),
    "R6": Rule(
        "radiation", "a delisting names the date of one of the client's listings"
    ),
    "R7": Rule("consultation", "an answer's watch date is not in the future"),
    "R8": Rule("consultation", "an answer's listing date is not in the future"),
    "R9": Rule("consultation", "a watched answer has a watch date and no listing date"),
    "R10": Rule("consultation", "a listed answer has a listing date"),
}

# SQL violation predicates for the rules that can be checked on a single row.
ROW_VIOLATION_CONDITIONS = {
    "R3": f"statut = '{WATCHED}' AND type_incident IS DISTINCT FROM '{PAYMENT}'",
    "R4": "(date_radiation > date_inscription) IS NOT TRUE",
    "R7": "date_surveillance > date_consultation",
    "R8": "date_inscription > date_consultation",
    "R9": f"statut = '{WATCHED}' AND (date_surveillance IS NULL OR date_inscription IS NOT NULL)",
    "R10": f"statut = '{LISTED}' AND date_inscription IS NULL",
}


def get_rule_ids(feed: str) -> list[str]:
    """Return the IDs of the rules that apply to a feed."""
    return [rule_id for rule_id, rule in RULES.items() if rule.feed == feed]


def any_violation_sql(feed: str) -> str:
    """Return a SQL predicate that is true when any of the feed's violation flags is set."""
    return f"({' OR '.join(get_rule_ids(feed))})"


def _with_row_violation_flags(df: DataFrame, feed: str) -> DataFrame:
    flags = [
        f"({ROW_VIOLATION_CONDITIONS[r]}) IS TRUE AS {r}"
        for r in get_rule_ids(feed)
        if r in ROW_VIOLATION_CONDITIONS
    ]
    return df.selectExpr("*", *flags)


def flag_inscription(
    inscription: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    hot_keys: HotKeys | None = None,
    with_last_watch: bool = False,
) -> DataFrame:
    """Add violation flags R1 to R3 to every row. Only payment listings are shuffled.

    ``with_last_watch`` adds the client's ``last_watch`` to those listings, regardless of its date.

    A watch falls within the delay range if and only if the latest watch that meets the minimum
    delay does not exceed the maximum. An as-of join checks this without comparing every listing
    with every watch.
    """
    hot_keys = hot_keys or HotKeys.of([KEY], inscription)
    min_delay, max_delay = policy.promotion_delay
    is_payment_listing = f"({IS_LISTING} AND type_incident = '{PAYMENT}')"
    watches = get_watch_events(inscription.filter(HAS_KEY)).selectExpr(
        *hot_keys.by, "date_surveillance AS day", "date_surveillance AS watch"
    )
    promotions = aggregate_as_of(
        inscription.filter(is_payment_listing),
        watches,
        hot_keys,
        f"date_inscription - {min_delay}",
        so_far={"old_enough": F.max("watch")},
        ever={"last_watch": F.max("watch")},
    ).selectExpr(
        *inscription.columns,
        "last_watch",
        "last_watch IS NULL AS R1",
        f"(old_enough >= date_inscription - {max_delay}) IS NOT TRUE AS R2",
    )
    non_promotions = inscription.filter(f"{is_payment_listing} IS NOT TRUE").selectExpr(
        "*", "false AS R1", "false AS R2"
    )
    flagged_df = _with_row_violation_flags(
        union_all([promotions, non_promotions]), "inscription"
    )
    return flagged_df if with_last_watch else flagged_df.drop("last_watch")


def flag_radiation(
    radiation: DataFrame, inscription: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Add violation flags R4 to R6 to every delisting."""
    hot_keys = hot_keys or HotKeys.of([KEY], radiation, inscription)
    listings = get_listing_events(inscription.filter(HAS_KEY)).selectExpr(
        *hot_keys.by, "date_inscription AS day", "date_inscription AS listing"
    )
    flagged_df = aggregate_as_of(
        radiation,
        listings,
        hot_keys,
        "date_inscription",
        so_far={"nearest": F.max("listing")},
        ever={"any_listing": F.max("listing")},
    ).selectExpr(
        *radiation.columns,
        "any_listing IS NULL AS R5",
        "(nearest = date_inscription) IS NOT TRUE AS R6",
    )
    return _with_row_violation_flags(flagged_df, "radiation")


def flag_consultation(consultation: DataFrame) -> DataFrame:
    """Add violation flags R7 to R10 to every lookup. Needs no shuffle, so it supports streaming."""
    return _with_row_violation_flags(consultation, "consultation")


def flag_feeds(
    feeds: Mapping[str, DataFrame],
    policy: Policy = DEFAULT_POLICY,
    key_cols: Sequence[str] = (KEY,),
    with_last_watch: bool = False,
) -> dict[str, DataFrame]:
    """Flag violations in all three feeds. Add ``lake_id`` to ``key_cols`` to check multiple lakes."""
    hot_keys = HotKeys.of(key_cols, feeds["inscription"], feeds["radiation"])
    return {
        "consultation": flag_consultation(feeds["consultation"]),
        "inscription": flag_inscription(
            feeds["inscription"], policy, hot_keys, with_last_watch
        ),
        "radiation": flag_radiation(feeds["radiation"], feeds["inscription"], hot_keys),
    }


def with_broken_rules(flagged_df: DataFrame, feed: str) -> DataFrame:
    """Replace a feed's flags with the array ``broken_rules``, which is null for a valid row."""
    rule_ids_sql = ", ".join(
        f"if({rule_id}, '{rule_id}', NULL)" for rule_id in get_rule_ids(feed)
    )
    broken_rules_sql = f"if({any_violation_sql(feed)}, split(concat_ws(',', {rule_ids_sql}), ','), NULL) AS broken_rules"
    return flagged_df.selectExpr("*", broken_rules_sql).drop(*get_rule_ids(feed))


def filter_violating_rows(flagged_df: DataFrame, feed: str) -> DataFrame:
    """Return each violating row once, with its ``broken_rules``."""
    return with_broken_rules(flagged_df.filter(any_violation_sql(feed)), feed)


def violations(flagged_df: DataFrame, feed: str) -> DataFrame:
    """Explode flagged rows into one row per violated ``rule_id``."""
    return filter_violating_rows(flagged_df, feed).selectExpr(
        "explode_outer(broken_rules) AS rule_id", "* EXCEPT (broken_rules)"
    )


def union_violations(flagged_feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Union the violations of several flagged feeds, adding a ``feed`` column."""
    return union_all(
        violations(df, feed).withColumn("feed", lit(feed))
        for feed, df in flagged_feeds.items()
    )


def find_rule_violations(
    rule_id: str, feeds: Mapping[str, DataFrame], policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the rows that violate the given rule, with the schema of its feed."""
    feed = RULES[rule_id].feed
    df = feeds[feed]
    if rule_id in ROW_VIOLATION_CONDITIONS:
        return df.filter(ROW_VIOLATION_CONDITIONS[rule_id])
    if feed == "inscription":
        flagged_df = flag_inscription(df, policy)
    else:
        flagged_df = flag_radiation(df, feeds["inscription"])
    return flagged_df.filter(rule_id).select(*df.columns)


def verdicts(
    violations_df: DataFrame, rule_ids: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count violations by ``rule_id``, including a passing row for each rule with none.

    A group with no violations is only reported if it has an input row with a null ``rule_id``.
    """
    counts = violations_df.groupBy(*group_cols).agg(
        *[
            expr(f"count_if(rule_id = '{rule_id}') AS `{rule_id}`")
            for rule_id in rule_ids
        ]
    )
    return counts.unpivot(
        list(group_cols), list(rule_ids), "rule_id", "n_violations"
    ).selectExpr("*", "n_violations = 0 AS passed")
