"""Queries for analysts and for the data catalog."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from watchbook.operators import catalog, clients, lifecycle, volumes
from watchbook.plans.period import FIRST_FILED_DAY, LAST_FILED_DAY, LAST_COMPLETE_MONTH
from watchbook.sources.stored_table import StoredTable
from watchbook.sources.tables import Tables
from watchbook.workspace import new_temp_folder


def _load_register(spark: SparkSession, sf_dir: str) -> tuple[DataFrame, DataFrame]:
    tables = Tables(spark, sf_dir)
    return tables["inscription"], tables["radiation"]


def daily_register_stock(
    spark: SparkSession,
    sf_dir: str,
    start_date: date = FIRST_FILED_DAY,
    end_date: date = LAST_FILED_DAY,
) -> DataFrame:
    """Count watched, listed and delisted clients at the end of each day."""
    return lifecycle.count_daily_states(
        *_load_register(spark, sf_dir), start_date, end_date
    )


def watch_cohort_funnel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the promotion and delisting funnel for monthly cohorts of watched clients."""
    return lifecycle.watch_cohort_funnel(*_load_register(spark, sf_dir))


def status_projection(
    spark: SparkSession,
    sf_dir: str,
    start_month: date = FIRST_FILED_DAY,
    end_month: date = LAST_COMPLETE_MONTH,
    horizon_months: int = 12,
) -> DataFrame:
    """Project client counts per state over ``horizon_months`` from month-end transitions."""
    transitions_df = lifecycle.count_monthly_transitions(
        *_load_register(spark, sf_dir), start_month, end_month
    )
    return lifecycle.project_states(transitions_df, horizon_months)


def delisting_survival(
    spark: SparkSession,
    sf_dir: str,
    as_of_date: date = LAST_FILED_DAY,
    max_age_days: int = 120,
) -> DataFrame:
    """Estimate the survival curve: the share of listings still active at each age in days."""
    return lifecycle.delisting_survival(
        *_load_register(spark, sf_dir), as_of_date, max_age_days
    )


def status_transitions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count client status transitions between lookup dates, including backward transitions."""
    return clients.status_transitions(Tables(spark, sf_dir)["consultation"])


def known_client_share(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the daily share of lookups for previously known clients."""
    tables = Tables(spark, sf_dir)
    return clients.known_client_share(tables["inscription"], tables["consultation"])


def lookup_activity_rollup(
    spark: SparkSession, sf_dir: str, out: str | None = None
) -> DataFrame:
    """Save lookup and distinct client counts by month and returned status."""
    activity_df = volumes.lookup_activity(Tables(spark, sf_dir)["consultation"])
    return StoredTable(spark, out or new_temp_folder(spark, "lookup-activity")).replace(
        activity_df
    )


def filing_lag_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each day's rows that were filed late or early."""
    return volumes.compute_filing_lag(Tables(spark, sf_dir).feeds())


def unusual_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag days when a feed's row count is far below or above its weekday baseline."""
    return volumes.unusual_days(Tables(spark, sf_dir).feeds())


def feed_column_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile the null count, distinct count and value range of every feed column."""
    return catalog.profile_columns(Tables(spark, sf_dir).feeds())


def catalog_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Discover the remote store's path patterns, columns, types and personal data."""
    return catalog.discover_datasets(Tables(spark, sf_dir).to_parse("published_files"))
