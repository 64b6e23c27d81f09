"""Streaming job that answers lookup requests as they arrive."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, expr, greatest, trunc

from watchbook.functions.dates import pack_dates
from watchbook.operators import status
from watchbook.operators.as_of import aggregate_as_of
from watchbook.operators.feeds import build_incident_rows, get_register_events
from watchbook.operators.frames import union_all
from watchbook.operators.skew import HotKeys, prefilter_by_keys
from watchbook.schema import KEY
from watchbook.streaming.base import GRACE_DAYS, OrderedJob, compute_step_end_dates
from watchbook.workspace import materialize

_REQUEST_COLUMNS = ("request_id", KEY, "date_consultation")
_EVENT_KINDS = ("watch", "listing")


def answer_on_receipt(
    requests: DataFrame, inscription: DataFrame, admissions: DataFrame
) -> DataFrame:
    """Answer each request once, using the register and admissions received at or before it.

    The as-of join collects the client's admissions dated up to ``date_consultation``, deduplicated
    by kind and date. The latest has almost always arrived by the time of the request, so earlier
    ones are searched only as a fallback.
    """
    admission_events = (
        get_register_events(build_incident_rows(admissions, "received_at"))
        .groupBy(KEY, "kind", expr("event_date AS day"))
        .agg(expr("min(received_at) AS since"))
        .selectExpr(
            KEY,
            "day",
            *[
                f"if(kind = '{k}', struct(day, since), NULL) AS declared_{k}"
                for k in _EVENT_KINDS
            ],
        )
    )
    aggregations = {kind: F.max(kind) for kind in _EVENT_KINDS}
    aggregations |= {
        f"declared_{kind}": collect_list(f"declared_{kind}") for kind in _EVENT_KINDS
    }
    joined_df = aggregate_as_of(
        requests,
        union_all([status.build_status_timeline(inscription), admission_events]),
        HotKeys.of([KEY], requests, inscription),
        "date_consultation",
        aggregations,
        once_per="request_id",
    )

    def build_latest_received_expr(kind: str) -> str:
        latest = f"try_element_at(declared_{kind}, -1)"
        received = (
            f"filter(declared_{kind}, admission -> admission.since <= received_at)"
        )
        return f"if({latest}.since > received_at, try_element_at({received}, -1).day, {latest}.day)"

    merged_df = joined_df.select(
        *requests.columns,
        expr(f"greatest(watch, {build_latest_received_expr('watch')}) AS watch"),
        greatest(
            "listing", pack_dates(build_latest_received_expr("listing"), "NULL")
        ).alias("listing"),
    )
    return status.with_answer(merged_df)


class LookupAnswers(OrderedJob):
    """Appends one answer per request to a stored table.

    To allow for late-arriving admissions, a request is buffered until an admission is received more
    than ``grace_days`` after it, or until :meth:`flush` is called.
    """

    def __init__(
        self,
        requests: DataFrame,
        admissions: DataFrame,
        inscription: DataFrame,
        folder: str,
        grace_days: int = GRACE_DAYS,
    ):
        super().__init__(union_all([requests, admissions]), folder)
        self._inscription = inscription
        self._grace_days = grace_days
        self._admissions = self._table("admissions")
        self._waiting = self._table("waiting")
        self._answers = self._table("answers", partition_by=["month"])

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        admissions = batch_df.filter("admission_id IS NOT NULL")
        self._admissions.append(
            admissions.drop("request_id", "date_consultation"), batch_id
        )
        requests = batch_df.filter("request_id IS NOT NULL")
        self._waiting.append(
            requests.select(*_REQUEST_COLUMNS, "received_at"), batch_id
        )

    def _advance(self) -> None:
        if self._waiting.exists():
            self._admissions.compact(if_many=True)
            latest = _get_received_at_literal(self._admissions.read(), "max")
            self._release(f"received_at + INTERVAL {self._grace_days} DAYS < {latest}")

    def flush(self) -> None:
        """Answer all pending requests. The job must be stopped, with all admissions ingested."""
        if self._waiting.exists():
            self._release("true")

    def _release(self, ready_condition: str) -> None:
        pending_df = self._waiting.read()
        start_date = date.min
        if not (ready_df := pending_df.filter(ready_condition)).isEmpty():
            for end_date in compute_step_end_dates(
                ready_df, "date(received_at)", date.max
            ):
                step_df = ready_df.filter(
                    f"date(received_at) BETWEEN DATE '{start_date}' AND DATE '{end_date}'"
                )
                answers = self._new_answers(step_df)
                self._answers.append(
                    answers.withColumn("month", trunc("received_at", "MM"))
                )
                start_date = end_date
            remaining_df = pending_df.filter(f"({ready_condition}) IS NOT TRUE")
            self._waiting.replace(remaining_df, self._waiting.last_number())

    def _new_answers(self, incoming_requests: DataFrame) -> DataFrame:
        """Answer only requests with no stored answer, which makes reprocessing idempotent."""
        earliest = _get_received_at_literal(incoming_requests, "min")
        requests = incoming_requests
        if self._answers.exists():
            is_recent = (
                f"month >= trunc(date({earliest}), 'MM') AND received_at >= {earliest}"
            )
            recent_answers = self._answers.read().filter(is_recent)
            requests = materialize(
                incoming_requests.distinct().join(
                    recent_answers, "request_id", "left_anti"
                )
            )

        # Admissions received by the earliest request are visible to all, so add them to the register.
        admissions = self._admissions.read()
        prior_incidents = build_incident_rows(
            admissions.filter(f"received_at <= {earliest}")
        )
        register = prefilter_by_keys(
            union_all([self._inscription, prior_incidents]), requests, [KEY]
        )
        return answer_on_receipt(
            requests, register, admissions.filter(f"received_at > {earliest}")
        )

    def answers(self, provisional: bool = False) -> DataFrame:
        """Return stored answers, plus current answers for pending requests if ``provisional``."""
        if not provisional or (
            self._answers.exists() and self._waiting.read().isEmpty()
        ):
            return self._answers.read().drop("received_at", "month")
        answer_dfs = [
            self._answers.read_before(None),
            self._new_answers(self._waiting.read()),
        ]
        return union_all(answer_dfs).drop("received_at", "month")


def _get_received_at_literal(df: DataFrame, agg_func: str) -> str:
    """Return the ``min`` or ``max`` of ``received_at`` as a time-zone-independent SQL literal."""
    timestamp = df.selectExpr(f"string({agg_func}(received_at))").first()[0]
    return f"TIMESTAMP_NTZ '{timestamp}'" if timestamp else "NULL"
