"""Score incident risk for clients not in the register, based on their lookup history.

A client about to default tends to be looked up by several lenders in a short time. The model is
trained on a client snapshot taken one horizon before the cutoff, so that all labels are known by
the cutoff, and is then applied to the snapshot at the cutoff.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from watchbook.functions.keys import is_well_formed
from watchbook.operators.feeds import HAS_KEY, get_client_events
from watchbook.operators.frames import union_all
from watchbook.schema import KEY
from watchbook.workspace import materialize

HORIZON_DAYS = 60


def _lookup_days_sql(min_days_ago: int, max_days_ago: int) -> str:
    """Return SQL that counts the days with a lookup in an inclusive range, capped at four."""
    bitmask = (1 << (max_days_ago + 1)) - (1 << min_days_ago)
    return f"least(bit_count(recent_days & {bitmask}L), 4)"


# ``recent_days`` has one bit per day before the cutoff. All features have low cardinality, so
# any number of clients aggregates into a small weighted table.
FEATURES = {
    "days_in_last_week": _lookup_days_sql(0, 6),
    "days_in_rest_of_month": _lookup_days_sql(7, 29),
    "days_in_month_before": _lookup_days_sql(30, 59),
    "time_since_last_lookup": "floor(2 * log2(1 + days_since_last))",
    "time_since_first_lookup": "floor(2 * log2(1 + least(days_since_first, 365)))",
    "is_probed": "int(bit_count(recent_days) > 15)",
    "has_real_key": "int(is_well_formed)",
}

_REG_PARAM = 1e-4
_SCORE_BINS = 100_000


def build_client_snapshots(
    consultation: DataFrame,
    inscription: DataFrame,
    cutoffs: list[date],
    horizon_days: int,
) -> DataFrame:
    """Build features and ``had_incident`` per cutoff for looked-up clients with no incident yet."""
    cutoff_literals = ", ".join(f"DATE '{cutoff}'" for cutoff in cutoffs)
    event_dfs = [
        consultation.filter(HAS_KEY).select(KEY, "date_consultation"),
        get_client_events(inscription).select(KEY, "event_date"),
    ]
    return (
        union_all(event_dfs)
        .selectExpr("*", f"explode(array({cutoff_literals})) AS cutoff")
        .filter(f"date_consultation <= cutoff OR event_date <= cutoff + {horizon_days}")
        .selectExpr("*", "datediff(cutoff, date_consultation) AS age")
        .groupBy(KEY, "cutoff")
        .agg(
            expr("bit_or(if(age < 60, shiftleft(1L, age), 0L)) AS recent_days"),
            expr("min(age) AS days_since_last"),
            expr("max(age) AS days_since_first"),
            expr("min(event_date) AS first_incident"),
        )
        .filter(
            "days_since_last IS NOT NULL AND (first_incident <= cutoff) IS NOT TRUE"
        )
        .withColumn("is_well_formed", is_well_formed(col(KEY)))
        .selectExpr(
            KEY,
            "cutoff",
            "first_incident IS NOT NULL AS had_incident",
            *[f"{sql} AS {name}" for name, sql in FEATURES.items()],
        )
    )


def fit_risk_model(training_df: DataFrame) -> str:
    """Fit a logistic regression and return its probability as SQL over the feature columns."""
    # A single sorted partition makes the fit deterministic regardless of input partitioning.
    weighted_samples = materialize(
        training_df.groupBy(*FEATURES, expr("double(had_incident) AS label"))
        .agg(expr("count(*) AS weight"))
        .repartition(1)
        .sortWithinPartitions(*FEATURES, "label")
    )
    base_rate = weighted_samples.selectExpr(
        "try_divide(sum(label * weight), sum(weight))"
    ).first()[0]
    if base_rate in (None, 0, 1):
        return f"{base_rate or 0}D"
    model = LogisticRegression(weightCol="weight", regParam=_REG_PARAM, tol=1e-5).fit(
        VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
            weighted_samples
        )
    )
    terms = [f"{coef}D * {name}" for coef, name in zip(model.coefficients, FEATURES)]
    return f"1 / (1 + exp(-({model.intercept}D + {' + '.join(terms)})))"


def score_incident_risk(
    consultation: DataFrame,
    inscription: DataFrame,
    cutoff: date,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Return each client's ``score`` at the cutoff and whether an incident followed in the horizon."""
    training_cutoff = cutoff - timedelta(days=horizon_days)
    snapshots = materialize(
        build_client_snapshots(
            consultation, inscription, [training_cutoff, cutoff], horizon_days
        )
    )
    score_sql = fit_risk_model(snapshots.filter(f"cutoff = DATE '{training_cutoff}'"))
    return snapshots.filter(f"cutoff = DATE '{cutoff}'").selectExpr(
        KEY, "had_incident", f"{score_sql} AS score"
    )


def evaluate_scores(scored_df: DataFrame) -> DataFrame:
    """Return one row with the client count, observed incident rate, mean score and ROC AUC.

    Scores are grouped into narrow bins first, so ranking sorts bins rather than clients.
    """
    lower_bins = Window.orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    return (
        scored_df.groupBy(expr(f"floor(score * {_SCORE_BINS}) AS step"))
        .agg(
            expr("count_if(had_incident) AS hits"),
            expr("count_if(NOT had_incident) AS misses"),
            expr("sum(score) AS scores"),
        )
        .withColumn("misses_below", F.sum("misses").over(lower_bins))
        .selectExpr(
            "coalesce(sum(hits + misses), 0) AS n_clients",
            "try_divide(sum(hits), sum(hits + misses)) AS incident_share",
            "try_divide(sum(scores), sum(hits + misses)) AS mean_score",
            "try_divide(sum(hits * (coalesce(misses_below, 0) + misses / 2)),"
            " double(sum(hits)) * sum(misses)) AS auc",
        )
    )
