"""As-of join: enrich each row with point-in-time aggregates for its key."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lag, lit

from watchbook.operators.skew import SLICE, HotKeys


def aggregate_as_of(
    df: DataFrame,
    timeline: DataFrame,
    hot_keys: HotKeys,
    date_expr: str,
    so_far: Mapping[str, Column],
    ever: Mapping[str, Column] | None = None,
    once_per: str | None = None,
) -> DataFrame:
    """Enrich each row with aggregates over its key's timeline.

    Both inputs are unioned, sorted and scanned once, which takes one shuffle and never produces
    row-event pairs. Hot keys are salted. Their events are pre-aggregated to one per day, so the
    events replicated to each salt bucket are bounded by the number of days.

    Args:
        df: The rows to enrich; each is returned once.
        timeline: Events with non-null key and ``day`` columns, plus value columns that are not in
            ``df``. Same-day events may be merged by taking the maximum of each value column.
        hot_keys: The join key columns and their skewed values in both inputs' source tables.
        date_expr: SQL expression for each row's as-of date. A null date or key matches no events.
        so_far: Aggregates over the events on or before that date, keyed by output column name.
        ever: Aggregates over all of the key's events, keyed by output column name.
        once_per: A non-null ID column to deduplicate on. Rows sharing an ID must be identical.
    """
    value_columns = [
        name for name in timeline.columns if name not in (*hot_keys.by, "day")
    ]
    if conflicts := set(df.columns) & {*value_columns, *so_far, *(ever or ())}:
        raise ValueError(
            f"the as-of join needs these column names itself: {sorted(conflicts)}"
        )
    max_exprs = [F.max(name).alias(name) for name in value_columns]
    timeline = hot_keys.condense(
        timeline, lambda events: events.groupBy(*hot_keys.by, "day").agg(*max_exprs)
    )
    if once_per:
        df = hot_keys.condense(df, lambda hot_rows: hot_rows.distinct())

    # Events have a null ``_row``, so they sort before same-day rows; duplicates end up adjacent.
    salted_rows = hot_keys.scatter(df).selectExpr(
        "*", f"{date_expr} AS _day", f"{once_per or 'true'} AS _row"
    )
    events = hot_keys.replicate(timeline).withColumnRenamed("day", "_day")
    window = Window.partitionBy(*hot_keys.by, SLICE).orderBy("_day", "_row")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    aggregates = {name: value.over(running_window) for name, value in so_far.items()}
    aggregates |= {
        name: value.over(full_window) for name, value in (ever or {}).items()
    }
    previous_id = lag("_row").over(window) if once_per else lit(None)
    return (
        salted_rows.unionByName(events, allowMissingColumns=True)
        .withColumns({**aggregates, "_previous": previous_id})
        .filter("_row IS NOT NULL AND _row IS DISTINCT FROM _previous")
        .select(*df.columns, *aggregates)
    )
