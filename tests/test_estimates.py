"""Test the error bounds of approximate queries and model accuracy on held-out days."""

from collections import Counter, defaultdict
from datetime import timedelta

import pandas as pd
import pytest

from tests.support import to_multiset, day, make_df, run_sql, write_table
from watchbook.days import date_range
from watchbook.operators import forecast, risk, sketches
from watchbook.plans import estimates
from watchbook.sources.stored_table import StoredTable
from watchbook.sources.tables import Tables

KEY_OCCURRENCES_SQL = "SELECT cle_bdf, file_date FROM (FROM inscription UNION ALL BY NAME FROM consultation)"


@pytest.fixture(params=["odd", "sample"])
def folder(request, odd_dir, data_dir):
    return odd_dir if request.param == "odd" else str(data_dir / "sf0.01")


def test_approx_distinct_client_counts_are_within_tolerance(spark, folder):
    keys_by_day, seen_keys = defaultdict(set), set()
    for key, file_date in to_multiset(run_sql(KEY_OCCURRENCES_SQL, folder)):
        keys_by_day[file_date] |= {key} - {None}
    estimated = sorted(to_multiset(estimates.approx_known_clients(spark, folder)))
    assert [row[0] for row in estimated] == sorted(keys_by_day)
    for file_date, *counts in estimated:
        seen_keys |= keys_by_day[file_date]
        assert counts == pytest.approx(
            [len(keys_by_day[file_date]), len(seen_keys)], rel=0.05, abs=2
        )


def test_incremental_run_reuses_stored_sketches(spark, tmp_path):
    def estimate_counts(*occurrences):
        rows = [
            (key, None, None, None, None, file_date) for key, file_date in occurrences
        ]
        for feed in ("inscription", "consultation"):
            write_table(tmp_path / f"{feed}.parquet", feed, rows)
        return to_multiset(
            estimates.approx_known_clients(spark, tmp_path, tmp_path / "sketches")
        )

    estimate_counts((None, day("01-01")), ("", day("01-02")), ("A", day("01-02")))
    counts = estimate_counts(("A", day("01-03")), ("B", day("01-03")))
    assert set(counts) == {
        (day("01-01"), 0, 0),
        (day("01-02"), 2, 2),
        (day("01-03"), 2, 3),
    }


def test_recomputes_sketches_for_backfilled_and_overwritten_days(spark, tmp_path):
    def write_day(month_day, *keys):
        for feed in ("inscription", "consultation"):
            rows = [(key, None, None, None, None, day(month_day)) for key in keys]
            write_table(tmp_path / f"{feed}.parquet/{month_day}.parquet", feed, rows)

    write_day("01-02", "A", "B")
    write_day("01-09", "A", "C")
    estimates.approx_known_clients(spark, tmp_path, tmp_path / "sketches")
    write_day("01-01", "D")
    write_day("01-02", "A", "C")
    counts = to_multiset(
        estimates.approx_known_clients(spark, tmp_path, tmp_path / "sketches")
    )
    assert set(counts) == {
        (day("01-01"), 1, 1),
        (day("01-02"), 2, 3),
        (day("01-09"), 2, 3),
    }


def test_listing_age_quantiles_are_within_rank_error(spark, folder):
    sql = """
        SELECT date_trunc('month', file_date)::DATE, date_consultation - date_inscription AS age
        FROM consultation WHERE statut = 'INSCRIT' AND age IS NOT NULL
    """
    ages = defaultdict(list)
    for month, age in to_multiset(run_sql(sql, folder)).elements():
        ages[month].append(age)
    estimated = to_multiset(estimates.approx_listing_age(spark, folder))
    assert {row[0]: row[1] for row in estimated} == {
        month: len(a) for month, a in ages.items()
    }
    for month, n, *quantiles in estimated:
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles):
            assert quantile in ages[month]
            assert sum(age < quantile for age in ages[month]) / n <= probability + 0.005
            assert (
                sum(age <= quantile for age in ages[month]) / n >= probability - 0.005
            )


def test_heavy_hitters_match_exact_counts(spark, folder):
    sql = """
        SELECT cle_bdf, count(*) FROM consultation WHERE cle_bdf IS NOT NULL GROUP BY 1
        HAVING count(*) >= 0.002 * (SELECT count(cle_bdf) FROM consultation)
    """
    assert to_multiset(estimates.approx_hot_keys(spark, folder)) == to_multiset(
        run_sql(sql, folder)
    )


def test_bloom_filter_has_no_false_negatives_and_can_be_reloaded(
    spark, folder, tmp_path
):
    known_keys = {key for key, _ in to_multiset(run_sql(KEY_OCCURRENCES_SQL, folder))}
    candidates_df = Tables(spark, folder)["candidates"]
    results = to_multiset(estimates.known_client_screen(spark, folder, tmp_path))
    unknown_key_flags = [flagged for key, flagged in results if key not in known_keys]
    assert (
        results.total() == candidates_df.select("cle_bdf").dropna().distinct().count()
    )
    assert all(flagged for key, flagged in results if key in known_keys)
    assert sum(unknown_key_flags) <= max(5, 0.01 * len(unknown_key_flags))
    reloaded_filter = sketches.KeyBloomFilter.from_blocks(
        StoredTable(spark, tmp_path).read()
    )
    assert to_multiset(reloaded_filter.screen(candidates_df)) == results


def test_risk_model_meets_auc_and_calibration_thresholds(spark, data_dir, tmp_path):
    predictions = estimates.incident_risk_model(
        spark, data_dir / "sf0.01", tmp_path
    ).toArrow()
    scores = pd.Series(predictions["score"])
    labels = pd.Series(predictions["had_incident"])
    auc = (scores.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()
    assert auc >= 0.75
    assert 1 / 1.5 <= scores.mean() / labels.mean() <= 1.5
    assert StoredTable(spark, tmp_path).read().first().auc == pytest.approx(
        auc, abs=0.002
    )


def test_risk_scores_cover_eligible_clients_without_data_leakage(spark, odd_dir):
    tables = Tables(spark, odd_dir)
    cutoff = day("09-14")
    event_date_sql = """
        CASE statut WHEN 'SURVEILLANCE' THEN date_surveillance
                    WHEN 'INSCRIT' THEN date_inscription END
    """
    sql = f"""
        SELECT DISTINCT cle_bdf, (first_event <= DATE '2025-11-13') IS TRUE
        FROM consultation
        LEFT JOIN (SELECT cle_bdf, min({event_date_sql}) AS first_event FROM inscription GROUP BY 1)
        USING (cle_bdf)
        WHERE cle_bdf IS NOT NULL AND date_consultation <= DATE '{cutoff}'
          AND (first_event <= DATE '{cutoff}') IS NOT TRUE
    """
    scores_df = risk.score_incident_risk(
        tables["consultation"], tables["inscription"], cutoff
    )
    as_of_scores_df = risk.score_incident_risk(
        tables["consultation"]
        .where(f"date_consultation <= DATE '{cutoff}'")
        .repartition(3),
        tables["inscription"].where(f"{event_date_sql} <= DATE '{cutoff}'"),
        cutoff,
    )
    assert to_multiset(scores_df.drop("score")) == to_multiset(run_sql(sql, odd_dir))
    assert to_multiset(scores_df.drop("had_incident")) == to_multiset(
        as_of_scores_df.drop("had_incident")
    )


def test_risk_score_is_zero_without_training_data(spark):
    lookups_df = make_df(
        spark, "consultation", [("A", day("09-01"), None, None, None, day("09-01"))]
    )
    scores_df = risk.score_incident_risk(
        lookups_df, make_df(spark, "inscription"), day("09-14")
    )
    assert to_multiset(scores_df) == {("A", False, 0.0): 1}


def test_forecast_holdout_error_is_within_tolerance(spark, data_dir):
    rows = to_multiset(estimates.lookup_volume_forecast(spark, data_dir / "sf0.01"))
    assert sorted(row[0] for row in rows) == date_range(day("10-17"), day("11-13"))
    assert sum(abs(actual - predicted) for _, actual, predicted in rows) <= 0.18 * sum(
        r[1] for r in rows
    )


def test_forecast_is_robust_to_outliers_and_ignores_future_data(spark):
    def baseline_volume(dt):
        return (100 + (dt - day("01-01")).days) * (1 if dt.weekday() > 4 else 3)

    train_end = day("03-31")
    volumes = {dt: baseline_volume(dt) for dt in date_range(day("01-01"), train_end)}
    volumes |= {day("02-03"): 0, day("03-28"): 5000, day("04-02"): 9000}
    lookups_df = make_df(
        spark, "date_consultation date", [(dt,) for dt in Counter(volumes).elements()]
    )
    forecast_df = forecast.forecast_lookup_volume(
        lookups_df, day("01-01"), train_end, train_end + timedelta(days=7)
    )
    for dt, actual, predicted in to_multiset(forecast_df):
        assert (actual, predicted) == (
            volumes.get(dt, 0),
            pytest.approx(baseline_volume(dt), rel=0.05),
        )
