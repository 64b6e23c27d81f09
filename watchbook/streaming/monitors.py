"""Streaming jobs that monitor the feeds and the request inbox, producing metrics and alerts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, expr, least

from watchbook.operators import rules
from watchbook.operators.feeds import HAS_KEY, IS_LISTING, IS_WATCH
from watchbook.operators.frames import union_all
from watchbook.policy import DEFAULT_POLICY, Policy
from watchbook.schema import KEY
from watchbook.streaming.base import (
    AggregatingJob,
    OrderedJob,
    StreamJob,
    compute_step_end_dates,
)

_LOOKUP_COUNTS = {
    "n_rows": "true",
    "n_future_watch": "R7",
    "n_future_listing": "R8",
    "n_bad_watch": "R9",
    "n_bad_listing": "R10",
    "n_bad_rows": rules.any_violation_sql("consultation"),
}


class RuleMonitor(StreamJob):
    """Appends lookups that violate a rule to ``alerts`` and maintains ``counts`` per file date."""

    def __init__(self, consultation: DataFrame, folder: str):
        super().__init__(rules.flag_consultation(consultation), folder)
        self.alerts = self._table("alerts")
        self.counts = self._table("counts")

    def _process(self, batch_df: DataFrame, number: int) -> None:
        self.alerts.append(
            rules.filter_violating_rows(batch_df, "consultation"), number
        )
        increments_df = batch_df.selectExpr(
            "file_date",
            *[f"bigint({sql}) AS {name}" for name, sql in _LOOKUP_COUNTS.items()],
        )
        previous_df = self.counts.read_before(number)
        by_date = union_all([increments_df, previous_df]).groupBy("file_date")
        self.counts.replace(
            by_date.agg(*[F.sum(name).alias(name) for name in _LOOKUP_COUNTS]), number
        )


class RequestVolume(StreamJob):
    """Maintains hourly request counts in ``hours``, handling duplicate and out-of-order delivery.

    Lateness is unbounded, so request IDs could never be evicted from a state store. Requests are
    logged to a table instead, and the hours affected by each batch are recomputed from that log.
    """

    _HOUR = ["received_date", "received_hour"]

    def __init__(self, requests: DataFrame, folder: str):
        deliveries_df = requests.selectExpr(
            "date(received_at) AS received_date",
            "hour(received_at) AS received_hour",
            "request_id",
            KEY,
            "date_consultation",
        )
        super().__init__(deliveries_df, folder)
        self._log = self._table("requests")
        self.hours = self._table("hours", key=self._HOUR)

    def _process(self, batch_df: DataFrame, number: int) -> None:
        self._log.append(batch_df, number)
        # Small enough to broadcast: at most 24 rows per calendar day, regardless of batch size.
        affected_hours_df = batch_df.select(*self._HOUR).distinct()
        min_date, max_date = batch_df.selectExpr(
            "min(received_date)", "max(received_date)"
        ).first()
        hourly_counts_df = (
            self._log.read()
            .filter(col("received_date").between(min_date, max_date))
            .join(broadcast(affected_hours_df), self._HOUR, "left_semi")
            .distinct()
            .groupBy(*self._HOUR)
            .agg(
                expr("count(*) AS n_requests"),
                expr(f"count(DISTINCT {KEY}) AS n_clients"),
                expr("count_if(date_consultation < received_date) AS n_backdated"),
                expr(
                    f"count_if({KEY} IS NULL OR date_consultation IS NULL) AS n_incomplete"
                ),
            )
        )
        self.hours.upsert(hourly_counts_df, number)


class OverdueWatches(OrderedJob, AggregatingJob):
    """Appends to ``alerts`` each watch still unresolved after the maximum promotion delay.

    A listing or a newer watch resolves a watch. The feed's latest ``file_date`` is the current
    event time. A streaming aggregation tracks when each client's first listing and each watch were
    first filed. Watches that are not yet due are staged in a table, so they expire even if the
    client never appears again, and batches only need to read those pending watches.
    """

    def __init__(
        self, inscription: DataFrame, folder: str, policy: Policy = DEFAULT_POLICY
    ):
        watch_sql = "struct(date_surveillance AS watched_on, file_date)"
        clients_df = inscription.groupBy(KEY).agg(
            expr("max(file_date) AS clock"),
            expr(f"min(if({IS_LISTING}, file_date, NULL)) AS listed"),
            expr(
                f"collect_set(if({IS_WATCH} AND {HAS_KEY}, {watch_sql}, NULL)) AS watches"
            ),
        )
        super().__init__(clients_df, folder)
        self._patience = policy.promotion_delay[1]
        self._pending = self._table("pending")
        # Each write's batch number is the date ordinal of the last deadline it covers.
        self.alerts = self._table("alerts")

    def _settled(self) -> date:
        return date.fromordinal(self.alerts.last_number() or 1)

    def _process(self, batch_df: DataFrame, number: int) -> None:
        is_open = f"watch.watched_on + {self._patience} > DATE '{self._settled()}'"
        open_watches_sql = f"inline_outer(filter(watches, watch -> {is_open}))"
        self._pending.append(
            batch_df.selectExpr(KEY, "clock", "listed", open_watches_sql), number
        )

    def _advance(self) -> None:
        if not self._pending.exists():
            return
        pending_df = self._pending.read()
        deadline_sql = f"watched_on + {self._patience}"
        cutoff_date = max(
            pending_df.selectExpr("max(clock) - 1").first()[0] or date.min,
            self._settled(),
        )
        newer_watches_window = Window.partitionBy(KEY).orderBy(desc("watched_on"))
        newer_watches_window = newer_watches_window.rowsBetween(
            Window.unboundedPreceding, -1
        )
        overdue_df = (
            pending_df.groupBy(KEY, "watched_on")
            .agg(expr("min(file_date) AS filed"), expr("min(listed) AS listed"))
            .withColumn(
                "answered", least("listed", F.min("filed").over(newer_watches_window))
            )
            .filter(
                f"filed <= {deadline_sql} AND (answered <= {deadline_sql}) IS NOT TRUE"
            )
            .selectExpr(
                KEY, "watched_on AS date_surveillance", f"{deadline_sql} AS deadline"
            )
        )
        for end_date in compute_step_end_dates(
            pending_df.filter(f"{deadline_sql} > DATE '{self._settled()}'"),
            deadline_sql,
            cutoff_date,
        ):
            in_step = (
                f"deadline > DATE '{self._settled()}' AND deadline <= DATE '{end_date}'"
            )
            self.alerts.append(overdue_df.filter(in_step), end_date.toordinal())
        remaining_df = pending_df.filter(f"{deadline_sql} > DATE '{cutoff_date}'")
        self._pending.replace(remaining_df, self._pending.last_number())
