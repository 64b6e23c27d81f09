"""Streaming job that updates the register from incoming admissions and requests."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from watchbook.days import ONE_DAY, date_range
from watchbook.operators.advance import build_feed_rows
from watchbook.operators.feeds import filter_filed_before
from watchbook.operators.frames import from_tuples, union_all
from watchbook.policy import DEFAULT_POLICY, Policy
from watchbook.schema import FEEDS, table_columns
from watchbook.sources.lake import DailyLake
from watchbook.streaming.base import GRACE_DAYS, OrderedJob, compute_step_end_dates

_MESSAGE_KEY = ["inbox", "message_id"]


class DailyRegister(OrderedJob):
    """Closes each day once, in date order, and writes its three feeds to ``lake``.

    A day closes when both inboxes have delivered a message received more than ``grace_days``
    after it, even if the day itself has no data. Rows received after their event date, or
    delivered after that day closed, are routed to :meth:`late_rows` and do not affect the feeds.

    Args:
        history: The ``inscription`` feed; only rows filed before ``first`` are used.
        first: The first day to close.
        last: The last day that may be closed.
    """

    def __init__(
        self,
        admissions: DataFrame,
        requests: DataFrame,
        history: DataFrame,
        lake: DailyLake,
        folder: str,
        first: date,
        last: date = date.max,
        grace_days: int = GRACE_DAYS,
        policy: Policy = DEFAULT_POLICY,
    ):
        inbox_dfs = [
            admissions.selectExpr(
                "'admissions' AS inbox",
                "admission_id AS message_id",
                "date_incident AS day",
                "*",
            ),
            requests.selectExpr(
                "'requests' AS inbox",
                "request_id AS message_id",
                "date_consultation AS day",
                "*",
            ),
        ]
        super().__init__(union_all(inbox_dfs), folder)
        self._history = filter_filed_before(history, first).select(
            *table_columns("inscription")
        )
        self._lake, self._policy = lake, policy
        self._first, self._last = first, last
        self._wait = timedelta(days=grace_days + 1)
        self._arrivals = self._table("arrivals", partition_by=["month"])
        self._late = self._table("late_rows")
        self._reached = self._table("reached")
        # Each write contains complete days; its batch number is the last day's date ordinal.
        self._closed = self._table("closed", partition_by=["feed"])

    def first_open_day(self) -> date:
        """Return the next day to be closed."""
        last_closed_ordinal = self._closed.last_number()
        return (
            self._first
            if last_closed_ordinal is None
            else date.fromordinal(last_closed_ordinal) + ONE_DAY
        )

    def _process(self, batch_df: DataFrame, number: int) -> None:
        timing_sql = f"""
            CASE WHEN day IS NULL THEN 'undated'
                 WHEN day < date(received_at) THEN 'received_late'
                 WHEN day < DATE '{self.first_open_day()}' THEN 'day_closed'
                 ELSE 'on_time' END AS timing
        """
        classified_df = batch_df.selectExpr("*", timing_sql)
        on_time_df = classified_df.filter("timing = 'on_time'").selectExpr(
            "*", "trunc(day, 'MM') AS month"
        )
        appended_dfs = [
            self._arrivals.append(on_time_df, number),
            self._late.append(classified_df.filter("timing != 'on_time'"), number),
        ]
        by_inbox = union_all(
            [*appended_dfs, self._reached.read_before(number)]
        ).groupBy("inbox")
        self._reached.replace(
            by_inbox.agg(expr("max(received_at) AS received_at")), number
        )

    def _advance(self) -> None:
        if self._reached.exists():
            watermark_sql = "if(count(*) = 2, date(min(received_at)), NULL)"
            watermark = self._reached.read().selectExpr(watermark_sql).first()[0]
            self.close_through(watermark - self._wait if watermark else date.min)

    def _open_arrivals(self) -> DataFrame:
        if not self._arrivals.exists():
            return from_tuples(self.spark, [], self._stream.schema.toDDL())
        start_date = self.first_open_day()
        is_open = f"month >= DATE '{start_date.replace(day=1)}' AND day >= DATE '{start_date}'"
        return self._arrivals.read().filter(is_open)

    def _open_rows(self, last: date) -> DataFrame:
        history_df = self._history
        arrivals_df = self._open_arrivals()
        if self._closed.exists():
            closed_inscription_df = self.rows().filter("feed = 'inscription'")
            history_df = history_df.unionByName(
                closed_inscription_df.select(*history_df.columns)
            )
        return build_feed_rows(
            history_df,
            arrivals_df,
            arrivals_df,
            self.first_open_day(),
            last,
            self._policy,
        )

    def close_through(self, day: date) -> None:
        """Close all open days through ``day``. On a stopped job, this bypasses the grace period."""
        if self.first_open_day() <= (cutoff_date := min(day, self._last)):
            for end_date in compute_step_end_dates(
                self._open_arrivals(), "day", cutoff_date
            ):
                self._closed.append(self._open_rows(end_date), end_date.toordinal())
        self._write_unfiled_days()

    def _write_unfiled_days(self) -> None:
        """Write closed days with missing feed files, including any left by an interrupted run."""
        if not self._closed.exists():
            return
        feeds_by_day = self._lake.filed()
        closed_days = date_range(self._first, self.first_open_day() - ONE_DAY)
        if incomplete_days := [
            day for day in closed_days if len(feeds_by_day.get(day, ())) < len(FEEDS)
        ]:
            self._lake.write_days(self.rows(), incomplete_days)

    def rows(self) -> DataFrame:
        """Return the rows of all closed days, with all feeds in one DataFrame."""
        return self._closed.read()

    def rows_through(self, day: date) -> DataFrame:
        """Return all closed rows plus provisional rows through ``day``, without closing any day."""
        provisional_df = self._open_rows(day) if self.first_open_day() <= day else None
        return union_all([self._closed.read_before(None), provisional_df])

    def late_rows(self) -> DataFrame:
        """Return deduplicated late or undated messages, with the reason in ``timing``.

        Messages that were also delivered on time are excluded.
        """
        on_time_keys_df = self._arrivals.read().select(*_MESSAGE_KEY).distinct()
        return (
            self._late.read()
            .distinct()
            .join(on_time_keys_df, _MESSAGE_KEY, "left_anti")
        )
