"""Streaming jobs that track clients across the ``inscription`` and ``radiation`` feeds.

Both keep fixed-size state per client and listing date in a streaming aggregation. Either feed
may arrive first, and partial aggregation before the shuffle limits skew from hot keys.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import datediff, expr

from watchbook.operators.feeds import HAS_KEY, get_client_events, get_listing_events
from watchbook.operators.frames import union_all
from watchbook.operators.skew import prefilter_by_keys
from watchbook.policy import DEFAULT_POLICY, Policy
from watchbook.schema import DELISTED, KEY, LISTED, WATCHED
from watchbook.streaming.base import AggregatingJob, OrderedJob, compute_step_end_dates


class ClientStatus(AggregatingJob):
    """Maintains one current row per client in ``clients``, regardless of arrival order."""

    def __init__(self, inscription: DataFrame, radiation: DataFrame, folder: str):
        # All watch events for a client share one state row, keyed by a null listing date.
        events_df = get_client_events(inscription).selectExpr(
            KEY, "listed_on AS date_inscription", "watched_on", "listed_on"
        )
        delistings_df = radiation.filter(
            f"{HAS_KEY} AND date_inscription IS NOT NULL"
        ).select(KEY, "date_inscription", "date_radiation")
        episodes_df = (
            union_all([events_df, delistings_df])
            .groupBy(KEY, "date_inscription")
            .agg(
                expr("max(watched_on) AS last_watch"),
                expr("max(listed_on) AS last_listing"),
                expr("min(date_radiation) AS delisted_on"),
            )
        )
        super().__init__(episodes_df, folder)
        self.clients = self._table("clients", key=[KEY])

    def _process(self, batch_df: DataFrame, number: int) -> None:
        updates_df = batch_df.filter(
            "last_watch IS NOT NULL OR last_listing IS NOT NULL"
        )
        if stored_df := self.clients.read_before(number):
            previous_df = prefilter_by_keys(stored_df, updates_df, [KEY]).join(
                updates_df, KEY, "left_semi"
            )
            updates_df = union_all([updates_df, previous_df])
        latest_listing_earliest_end = "struct(last_listing, -unix_date(delisted_on))"
        state_sql = f"""
            CASE WHEN delisted_on IS NOT NULL THEN '{DELISTED}'
                 WHEN last_listing IS NOT NULL THEN '{LISTED}' ELSE '{WATCHED}' END AS state
        """
        merged_df = updates_df.groupBy(KEY).agg(
            expr("max(last_watch) AS last_watch"),
            expr("max(last_listing) AS last_listing"),
            expr(f"max_by(delisted_on, {latest_listing_earliest_end}) AS delisted_on"),
        )
        self.clients.upsert(
            merged_df.selectExpr(KEY, state_sql, f"* EXCEPT ({KEY})"), number
        )


class DelistingMatch(OrderedJob, AggregatingJob):
    """Appends each on-schedule delisting to ``confirmed`` once its matching listing has arrived."""

    _MATCH = [KEY, "date_inscription", "date_radiation"]

    def __init__(
        self,
        inscription: DataFrame,
        radiation: DataFrame,
        folder: str,
        policy: Policy = DEFAULT_POLICY,
    ):
        min_delay, max_delay = policy.delisting_delay
        listings_df = get_listing_events(inscription).selectExpr(
            KEY, "date_inscription", "file_date AS listing_filed"
        )
        delay = datediff("date_radiation", "date_inscription")
        delistings_df = radiation.withColumn("delay", delay).filter(
            delay.between(min_delay, max_delay)
        )
        delays = range(min_delay, max_delay + 1)
        stack_args = ", ".join(f"{d}, filed_{d}" for d in delays)
        matches_df = (
            union_all([listings_df, delistings_df])
            .filter(HAS_KEY)
            .groupBy(KEY, "date_inscription")
            .agg(
                expr("min(listing_filed) AS listing_filed"),
                *[
                    expr(f"min(if(delay = {d}, file_date, NULL)) AS filed_{d}")
                    for d in delays
                ],
            )
            .selectExpr(
                "*",
                f"stack({len(delays)}, {stack_args}) AS (delay_days, delisting_filed)",
            )
            .filter("listing_filed IS NOT NULL AND delisting_filed IS NOT NULL")
            .selectExpr(
                KEY,
                "date_inscription",
                "date_inscription + delay_days AS date_radiation",
                "delay_days",
                "greatest(listing_filed, delisting_filed) AS confirmed_on",
            )
        )
        super().__init__(matches_df, folder)
        self._matched = self._table("matched")
        self.confirmed = self._table("confirmed")

    def _process(self, batch_df: DataFrame, number: int) -> None:
        self._matched.append(batch_df, number)

    def _advance(self) -> None:
        if not self._matched.exists():
            return
        matched_df = self._matched.read()
        start_date = matched_df.selectExpr("min(date_radiation)").first()[0]
        if start_date is None and self.confirmed.exists():
            return
        for end_date in compute_step_end_dates(matched_df, "date_radiation", date.max):
            # Duplicate input rows re-emit their match, so deduplicate against confirmed matches.
            # The date filter lets the scan skip other days using file statistics.
            in_step = f"date_radiation BETWEEN DATE '{start_date or end_date}' AND DATE '{end_date}'"
            by_match = matched_df.filter(in_step).groupBy(*self._MATCH, "delay_days")
            new_df = by_match.agg(expr("min(confirmed_on) AS confirmed_on"))
            if self.confirmed.exists():
                new_df = new_df.join(
                    self.confirmed.read().filter(in_step), self._MATCH, "left_anti"
                )
            self.confirmed.append(new_df)
            start_date = end_date
        self._matched.replace(matched_df.limit(0), self._matched.last_number())
