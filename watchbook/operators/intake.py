"""Admitting candidates to the register, subject to the daily event target.

Promotions take precedence and are never capped. The remaining slots are filled with candidates
ordered by the MD5 of their key, which is deterministic and unbiased across senders.
"""

from __future__ import annotations

import json
from collections import Counter
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, count, expr, from_json, lit

from watchbook.days import date_range
from watchbook.functions import hashing
from watchbook.operators import schedule
from watchbook.operators.feeds import HAS_KEY, filter_filed_before, build_incident_rows
from watchbook.operators.frames import build_calendar, from_tuples, union_all
from watchbook.operators.skew import top_n_per_group, prefilter_by_keys
from watchbook.policy import DEFAULT_POLICY, Policy
from watchbook.schema import KEY, OVER_INDEBTED, PAYMENT
from watchbook.workspace import materialize

# The second hash is only a tiebreaker for MD5 collisions.
_PRIORITY = f"md5({KEY}) || hex(xxhash64({KEY})) AS priority"
_INCIDENT_TYPE = (
    f"if(place <= n_direct, '{OVER_INDEBTED}', '{PAYMENT}') AS type_incident"
)
_DAILY_PROMOTIONS_SCHEMA = "quota_date date, n_promotions bigint"

# Above this many candidates per slot, it is worth pruning the pool before iterating.
_OVERSUBSCRIPTION_FACTOR = 4


def _split_quota(daily_promotions: DataFrame, policy: Policy) -> DataFrame:
    slots = f"greatest({policy.daily_events} - n_promotions, 0)"
    direct = f"bigint(bround({slots} * {policy.direct_share}D))"
    return daily_promotions.selectExpr(
        "*", f"{direct} AS n_direct", f"{slots} - {direct} AS n_watches"
    )


def compute_daily_quota(
    inscription: DataFrame,
    start_date: date,
    end_date: date,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Count promotions due per day and split the remaining slots into listings and watches."""
    due_promotions = schedule.promotion_calendar(
        inscription, start_date, end_date, policy
    )
    daily_promotions = (
        union_all(
            [
                due_promotions,
                build_calendar(
                    inscription.sparkSession, start_date, end_date, "due_date"
                ),
            ]
        )
        .groupBy(expr("due_date AS quota_date"))
        .agg(count(KEY).alias("n_promotions"))
    )
    return _split_quota(daily_promotions, policy)


def _build_applications(
    candidates: DataFrame, known_keys: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Union applications in the date range with known keys, which get a null ``date_incident``."""
    in_range = candidates.filter(
        f"date_candidature BETWEEN DATE '{start_date}' AND DATE '{end_date}'"
    )
    applications = in_range.selectExpr(KEY, "date_candidature AS date_incident")
    return union_all(
        [applications, prefilter_by_keys(known_keys.select(KEY), applications, [KEY])]
    ).filter(HAS_KEY)


def _allocate_quota_slots(
    applicants: DataFrame, quota: DataFrame, policy: Policy
) -> DataFrame:
    """Rank applicants per ``date_incident``, keep those within quota and add the incident type."""
    ranked = top_n_per_group(
        applicants, ["date_incident"], ["priority"], policy.daily_events, "place"
    )
    # The quota has only one row per day, so it is small enough to broadcast.
    slots = broadcast(
        quota.selectExpr("quota_date AS date_incident", "n_direct", "n_watches")
    )
    return (
        ranked.join(slots, "date_incident")
        .filter("place <= n_direct + n_watches")
        .selectExpr("*", _INCIDENT_TYPE)
    )


def admit_candidates(
    candidates: DataFrame,
    known_keys: DataFrame,
    quota: DataFrame,
    start_date: date,
    end_date: date,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Fill a fixed ``quota`` with candidates that are not in ``known_keys``.

    Each key is considered only on its earliest application date in the range.
    """
    applicants = (
        _build_applications(candidates, known_keys, start_date, end_date)
        .groupBy(KEY)
        .agg(
            expr("min(date_incident) AS date_incident"),
            expr("bool_or(date_incident IS NULL) AS is_known"),
        )
        .filter("NOT is_known")
        .selectExpr(KEY, "date_incident", _PRIORITY)
    )
    return build_incident_rows(_allocate_quota_slots(applicants, quota, policy))


def backfill_intake(
    inscription: DataFrame,
    consultation: DataFrame,
    candidates: DataFrame,
    start_date: date,
    end_date: date,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return the ``inscription`` rows for daily intake from ``start_date`` through ``end_date``.

    There are two dependencies between days: an admitted watch uses a slot when it is promoted, and
    a rejected candidate is reconsidered on their next application date. Both are captured by two
    values per day: the promotion count and the cutoff (the priority of the last admitted key).

    These are solved by fixed-point iteration, allocating all days at once from the previous
    iteration's values. A day depends only on earlier days, so each iteration finalizes at least
    one more day, and the converged result matches a sequential daily run. In practice this takes
    a few iterations per month in the range.
    """
    spark = inscription.sparkSession
    days = date_range(start_date, end_date)
    history = filter_filed_before(inscription, start_date)
    known_keys = union_all(
        df.select(KEY)
        for df in (history, filter_filed_before(consultation, start_date))
    )

    pending_promotions = materialize(
        schedule.promotion_calendar(history, start_date, end_date, policy)
    )
    pending_counts = Counter(
        dict(pending_promotions.groupBy("due_date").count().collect())
    )
    pool = materialize(
        _build_candidate_pool(
            _build_applications(candidates, known_keys, start_date, end_date), policy
        )
    )
    if pool.count() > _OVERSUBSCRIPTION_FACTOR * policy.daily_events * len(days):
        pool = materialize(_prune_candidate_pool(pool, days, policy))

    promotion_counts, cutoffs = pending_counts, {}
    while True:
        count_rows = [(day, promotion_counts[day]) for day in days]
        quota = _split_quota(
            from_tuples(spark, count_rows, _DAILY_PROMOTIONS_SCHEMA), policy
        )
        admitted = _allocate_quota_slots(
            _explode_applicant_days(pool, days, cutoffs), quota, policy
        ).selectExpr(
            "*",
            f"if(type_incident = '{PAYMENT}', date_incident + delay, NULL) AS due_date",
        )
        next_state = _compute_promotions_and_cutoffs(
            admitted, pending_counts, end_date, policy
        )
        if next_state == (promotion_counts, cutoffs):
            break
        promotion_counts, cutoffs = next_state

    new_promotions = admitted.filter(f"due_date <= DATE '{end_date}'").selectExpr(
        KEY, "date_incident AS date_surveillance", "due_date"
    )
    return schedule.build_promotion_rows(
        pending_promotions.unionByName(new_promotions)
    ).unionByName(build_incident_rows(admitted))


def _build_candidate_pool(applications: DataFrame, policy: Policy) -> DataFrame:
    """Return one row per new key, with its sorted, distinct application dates in ``days``."""
    dated_applications = applications.filter("date_incident IS NOT NULL")
    known_keys = applications.filter("date_incident IS NULL").select(KEY).distinct()
    return (
        dated_applications.groupBy(KEY)
        .agg(expr("sort_array(collect_set(date_incident)) AS days"))
        .join(known_keys, KEY, "left_anti")
        .select(
            "*", expr(_PRIORITY), hashing.promotion_delay(KEY, policy).alias("delay")
        )
    )


def _apply_cutoffs(
    pool: DataFrame, days: list[date], cutoffs: dict[date, str]
) -> DataFrame:
    """Add ``gets_in``: the 1-based index of a key's first application within the cutoff, or 0."""
    cutoff_array = from_json(
        lit(json.dumps([cutoffs.get(day) for day in days])), "array<string>"
    )
    meets_cutoff = (
        f"day -> (priority > cutoffs[datediff(day, DATE '{days[0]}')]) IS NOT TRUE"
    )
    return pool.withColumn("cutoffs", cutoff_array).selectExpr(
        *pool.columns,
        f"int(array_position(transform(days, {meets_cutoff}), true)) AS gets_in",
    )


def _prune_candidate_pool(
    pool: DataFrame, days: list[date], policy: Policy
) -> DataFrame:
    """Drop keys that cannot be admitted under any quota.

    First-time applicants cannot have been admitted earlier. A key that ranks below a full daily
    target of them on every one of its application dates is therefore always rejected, and
    dropping it does not affect other admissions.
    """
    first_applications = pool.selectExpr("days[0] AS day", "priority")
    ranked = top_n_per_group(
        first_applications, ["day"], ["priority"], policy.daily_events, "place"
    )
    daily_cutoffs = ranked.filter(f"place = {policy.daily_events}").select(
        "day", "priority"
    )
    screened = _apply_cutoffs(pool, days, dict(daily_cutoffs.collect()))
    return screened.filter("gets_in > 0").drop("gets_in")


def _explode_applicant_days(
    pool: DataFrame, days: list[date], cutoffs: dict[date, str]
) -> DataFrame:
    """Return one row per key and application date, through its admission date if it has one."""
    explode_dates = (
        "explode(if(gets_in > 0, slice(days, 1, gets_in), days)) AS date_incident"
    )
    return _apply_cutoffs(pool, days, cutoffs).selectExpr(
        KEY, "priority", "delay", explode_dates
    )


def _compute_promotions_and_cutoffs(
    admitted: DataFrame, pending_counts: Counter[date], end_date: date, policy: Policy
) -> tuple[Counter[date], dict[date, str]]:
    """Compute an iteration's promotion counts and cutoffs. Days with free slots have no cutoff."""
    summary = admitted.groupBy("date_incident", "due_date").agg(
        expr("count(*) AS n"),
        expr("max(if(place = n_direct + n_watches, priority, NULL)) AS cutoff"),
    )
    promotion_counts = pending_counts.copy()
    cutoffs = {}
    for day, due_date, n, cutoff in summary.collect():
        if due_date is not None and due_date <= end_date:
            promotion_counts[due_date] += n
        if cutoff is not None:
            cutoffs[day] = cutoff
    zero_quota_cutoffs = {
        day: "" for day, n in promotion_counts.items() if n >= policy.daily_events
    }
    return promotion_counts, cutoffs | zero_quota_cutoffs
