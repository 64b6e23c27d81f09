"""Queries on the schedule of promotions and delistings."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from watchbook.functions import hashing
from watchbook.operators import feeds, schedule
from watchbook.plans.period import LAST_FILED_DAY, RUN_DAY
from watchbook.schema import KEY
from watchbook.sources.tables import Tables


def hash_bucket(
    spark: SparkSession, sf_dir: str, salt: str = "shard:", n_buckets: int = 1000
) -> DataFrame:
    """Bucket register rows by a stable hash of the client key, for reproducible splits."""
    bucket_col = hashing.hash_bucket(KEY, salt, n_buckets)
    return Tables(spark, sf_dir)["inscription"].withColumn("bucket", bucket_col)


def key_schedule(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each client's delays and delisting selection under both byte orders."""
    return schedule.build_key_schedule(Tables(spark, sf_dir)["inscription"])


def byte_order_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the clients whose schedule differs between byte orders."""
    return schedule.measure_byte_order_drift(Tables(spark, sf_dir)["inscription"])


def latest_watch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest watch date for each client."""
    return schedule.get_latest_watches(Tables(spark, sf_dir)["inscription"])


def schedule_promotions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the date on which each watch would be promoted."""
    return schedule.schedule_promotions(
        feeds.get_watch_events(Tables(spark, sf_dir)["inscription"])
    )


def select_for_delisting(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Filter listings to the clients selected for delisting."""
    return schedule.select_for_delisting(
        feeds.get_listing_events(Tables(spark, sf_dir)["inscription"])
    )


def schedule_delistings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the prospective delisting date for each listing."""
    return schedule.schedule_delistings(
        feeds.get_listing_events(Tables(spark, sf_dir)["inscription"])
    )


def due_promotions(
    spark: SparkSession, sf_dir: str, run_date: date = RUN_DAY
) -> DataFrame:
    """Generate the promotion records due on ``run_date``."""
    history_df = feeds.filter_filed_before(
        Tables(spark, sf_dir)["inscription"], run_date
    )
    return schedule.get_due_promotions(history_df, run_date)


def due_delistings(
    spark: SparkSession, sf_dir: str, run_date: date = RUN_DAY
) -> DataFrame:
    """Generate the delisting records due on ``run_date``."""
    history_df = feeds.filter_filed_before(
        Tables(spark, sf_dir)["inscription"], run_date
    )
    return schedule.due_delistings(history_df, run_date, run_date)


def promotion_calendar(
    spark: SparkSession, sf_dir: str, start_date: date = RUN_DAY
) -> DataFrame:
    """List upcoming promotions from ``start_date`` onward."""
    return schedule.promotion_calendar(Tables(spark, sf_dir)["inscription"], start_date)


def delisting_calendar(
    spark: SparkSession, sf_dir: str, start_date: date = RUN_DAY
) -> DataFrame:
    """List upcoming delistings from ``start_date`` onward."""
    return schedule.delisting_calendar(
        Tables(spark, sf_dir)["inscription"], start_date
    ).select(KEY, "type_incident", "date_inscription", "due_date")


def missed_promotions(
    spark: SparkSession, sf_dir: str, as_of_date: date = LAST_FILED_DAY
) -> DataFrame:
    """List overdue promotions that were never recorded and need backfilling."""
    return schedule.missed_promotions(Tables(spark, sf_dir)["inscription"], as_of_date)


def missed_delistings(
    spark: SparkSession, sf_dir: str, as_of_date: date = LAST_FILED_DAY
) -> DataFrame:
    """Return listings that are past their scheduled end date with no recorded delisting."""
    tables = Tables(spark, sf_dir)
    return schedule.missed_delistings(
        tables["inscription"], tables["radiation"], as_of_date
    )


def delisting_schedule_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report which byte order each day's recorded delistings match."""
    return schedule.audit_delisting_schedule(Tables(spark, sf_dir)["radiation"])
