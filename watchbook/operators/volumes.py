"""Reports on feed volumes and filing lag."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import collect_list, expr, weekday

from watchbook.operators.feeds import EXPLODE_FEEDS, stack_feeds
from watchbook.operators.frames import union_all
from watchbook.schema import KEY, LISTED, UNLISTED, WATCHED

BASELINE_WEEKS = 5


def lookup_activity(consultation: DataFrame) -> DataFrame:
    """Count lookups and distinct clients by month and answer, with subtotals under ``ALL``.

    Answers are pivoted into columns, so each client is shuffled once per month and once for the
    total across months.
    """
    known_statuses = (UNLISTED, WATCHED, LISTED)
    answer_conditions = {answer: f"statut = '{answer}'" for answer in known_statuses}
    answer_conditions |= {
        "OTHER": f"(statut IN {known_statuses}) IS NOT TRUE",
        "ALL": "true",
    }
    client_counts = (
        consultation.selectExpr(
            "*", "explode(array(trunc(file_date, 'month'), NULL)) AS month"
        )
        .groupBy("month", KEY)
        .agg(
            *[
                expr(f"count_if({sql}) AS `{answer}`")
                for answer, sql in answer_conditions.items()
            ]
        )
        .unpivot(["month", KEY], list(answer_conditions), "answer", "n")
        .filter("n > 0")
    )
    grand_total = consultation.sparkSession.sql("SELECT 'ALL' AS answer, 0L AS n")
    return (
        union_all([client_counts, grand_total])
        .groupBy("month", "answer")
        .agg(expr("sum(n) AS n_lookups"), expr(f"count({KEY}) AS n_clients"))
        .withColumn("month", expr("coalesce(date_format(month, 'yyyy-MM'), 'ALL')"))
    )


def compute_filing_lag(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Count on-time, late, early and undated rows per feed and file date, with the maximum lag."""
    event_date_sql = f"""
        CASE WHEN feed = 'consultation' THEN date_consultation
             WHEN feed = 'radiation' THEN date_radiation
             WHEN statut = '{LISTED}' THEN date_inscription ELSE date_surveillance END
    """
    return (
        stack_feeds(feeds)
        .selectExpr(
            "feed", "file_date", f"datediff(file_date, {event_date_sql}) AS lag"
        )
        .groupBy("feed", "file_date")
        .agg(
            expr("count_if(lag = 0) AS n_on_time"),
            expr("count_if(lag > 0) AS n_late"),
            expr("count_if(lag < 0) AS n_early"),
            expr("count_if(lag IS NULL) AS n_undated"),
            expr("max(if(lag > 0, lag, NULL)) AS max_lag_days"),
        )
    )


def unusual_days(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Compare each feed's daily row count with the trailing median for the same weekday."""
    daily_counts = (
        stack_feeds(feeds).groupBy("feed", "file_date").agg(expr("count(*) AS n_rows"))
    )
    date_spine = (
        daily_counts.selectExpr(
            "min(file_date) AS first_day", "max(file_date) AS last_day"
        )
        .selectExpr("explode(sequence(first_day, last_day)) AS file_date")
        .selectExpr(EXPLODE_FEEDS, "file_date")
    )
    baseline_window = (
        Window.partitionBy("feed", weekday("file_date"))
        .orderBy("file_date")
        .rowsBetween(-BASELINE_WEEKS, -1)
    )
    median_sql = f"sort_array(earlier)[{BASELINE_WEEKS // 2}]"
    return (
        date_spine.join(daily_counts, ["feed", "file_date"], "left")
        .fillna({"n_rows": 0})
        .withColumn("earlier", collect_list("n_rows").over(baseline_window))
        .selectExpr(
            "* EXCEPT (earlier)",
            f"if(size(earlier) = {BASELINE_WEEKS}, {median_sql}, NULL) AS baseline",
        )
        .selectExpr(
            "*",
            """CASE WHEN baseline IS NULL THEN 'no_baseline' WHEN 2 * n_rows < baseline THEN 'low'
                    WHEN n_rows > 2 * baseline THEN 'high' ELSE 'normal' END AS verdict""",
        )
    )
