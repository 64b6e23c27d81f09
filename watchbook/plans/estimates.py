"""Approximate and predictive queries, validated against error bounds rather than exact results."""

from __future__ import annotations

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from watchbook.jobs.snapshot import refresh_client_sketches
from watchbook.operators import forecast, risk, sketches
from watchbook.operators.clients import get_key_occurrences
from watchbook.plans.period import FIRST_FILED_DAY, LAST_FILED_DAY
from watchbook.sources.stored_table import StoredTable
from watchbook.sources.tables import Tables
from watchbook.workspace import new_temp_folder

log = logging.getLogger(__name__)


def approx_known_clients(
    spark: SparkSession, sf_dir: str, out: str | None = None
) -> DataFrame:
    """Estimate the distinct client count over time from persisted daily sketches.

    Reruns with the same ``out`` are incremental: keys are read only for days with new or
    changed files.
    """
    feeds = [Tables(spark, sf_dir)[name] for name in ("inscription", "consultation")]
    sketch_table = StoredTable(spark, out or new_temp_folder(spark, "client-sketches"))
    return sketches.estimate_distinct_clients(
        refresh_client_sketches(sketch_table, *feeds)
    )


def approx_listing_age(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate monthly age quantiles for the listings reported to lenders."""
    return sketches.estimate_listing_age_quantiles(
        Tables(spark, sf_dir)["consultation"]
    )


def approx_hot_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find heavy hitters among lookup keys, such as placeholders and probes."""
    return sketches.find_heavy_hitters(Tables(spark, sf_dir)["consultation"])


def known_client_screen(
    spark: SparkSession, sf_dir: str, out: str | None = None
) -> DataFrame:
    """Persist a Bloom filter of all known clients and check candidate keys against it."""
    tables = Tables(spark, sf_dir)
    bloom = sketches.KeyBloomFilter.build(
        get_key_occurrences(tables["inscription"], tables["consultation"])
    )
    blocks_df = StoredTable(spark, out or new_temp_folder(spark, "known-keys")).replace(
        bloom.blocks
    )
    return sketches.KeyBloomFilter(blocks_df, bloom.n_blocks).screen(
        tables["candidates"]
    )


def incident_risk_model(
    spark: SparkSession,
    sf_dir: str,
    out: str | None = None,
    as_of_date: date = LAST_FILED_DAY,
) -> DataFrame:
    """Score clients one prediction horizon before ``as_of_date`` and save evaluation metrics."""
    tables = Tables(spark, sf_dir)
    cutoff = as_of_date - timedelta(days=risk.HORIZON_DAYS)
    scored_df = risk.score_incident_risk(
        tables["consultation"], tables["inscription"], cutoff
    )
    metrics_table = StoredTable(spark, out or new_temp_folder(spark, "risk-quality"))
    metrics = metrics_table.replace(risk.evaluate_scores(scored_df)).first()
    log.info("incident risk at %s: %s", cutoff, metrics.asDict())
    return scored_df


def lookup_volume_forecast(
    spark: SparkSession,
    sf_dir: str,
    start_date: date = FIRST_FILED_DAY,
    end_date: date = LAST_FILED_DAY,
    holdout_weeks: int = 4,
) -> DataFrame:
    """Forecast lookup volume for the last ``holdout_weeks`` from prior days, alongside actuals."""
    consultation_df = Tables(spark, sf_dir)["consultation"]
    return forecast.forecast_lookup_volume(
        consultation_df, start_date, end_date - timedelta(weeks=holdout_weeks), end_date
    )
