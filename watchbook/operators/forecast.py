"""Forecasting daily lookup volume for capacity planning."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    avg,
    expr,
    percentile,
    regr_intercept,
    regr_slope,
    try_divide,
)

from watchbook.operators.frames import build_calendar, union_all

# A day is an outlier (outage or spike) if its volume differs by more than this factor from the
# median for the same weekday in nearby weeks.
_OUTLIER_FACTOR = 1.5
_NEARBY_WEEKS = 3


def forecast_lookup_volume(
    consultation: DataFrame, start_date: date, train_end_date: date, end_date: date
) -> DataFrame:
    """Forecast lookup volume for each day after ``train_end_date`` through ``end_date``.

    Volume is modelled as a linear trend times a per-weekday level, fitted on ``start_date``
    through ``train_end_date`` with outliers excluded. The first aggregation leaves one row per
    day, so the window partitions are small.
    """
    lookups = consultation.filter(
        f"date_consultation BETWEEN DATE '{start_date}' AND DATE '{end_date}'"
    ).selectExpr("date_consultation AS day", "true AS is_lookup")
    daily_counts = (
        union_all(
            [
                lookups,
                build_calendar(consultation.sparkSession, start_date, end_date, "day"),
            ]
        )
        .groupBy("day")
        .agg(expr("count(is_lookup) AS actual"))
        .selectExpr(
            "*",
            "weekday(day) AS weekday",
            f"datediff(day, DATE '{start_date}') AS t",
            f"if(day <= DATE '{train_end_date}', actual, NULL) AS seen",
        )
    )
    weekday_window = Window.partitionBy("weekday")
    global_window = Window.partitionBy()
    rolling_window = weekday_window.orderBy("day").rowsBetween(
        -_NEARBY_WEEKS, _NEARBY_WEEKS
    )
    is_inlier = (
        f"seen BETWEEN typical / {_OUTLIER_FACTOR} AND typical * {_OUTLIER_FACTOR}"
    )
    return (
        daily_counts.withColumn("typical", percentile("seen", 0.5).over(rolling_window))
        .withColumn("usual", expr(f"if({is_inlier}, seen, NULL)"))
        .withColumn("level", avg("usual").over(weekday_window))
        .withColumn("relative", try_divide("usual", "level"))
        .withColumns(
            {
                "slope": regr_slope("relative", "t").over(global_window),
                "intercept": regr_intercept("relative", "t").over(global_window),
            }
        )
        .filter(f"day > DATE '{train_end_date}'")
        .selectExpr(
            "day AS forecast_date",
            "actual",
            "greatest(level * coalesce(intercept + slope * t, 1), 0D) AS forecast",
        )
    )
