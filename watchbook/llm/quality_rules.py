"""Rule-based quality filtering with a statistical guarantee on the false rejection rate.

Fixed *base rules* reject texts that are too short or too repetitive. Every other rule rejects a
text if a signal (see ``signals.SHARE_COLUMNS``) exceeds a cutoff calibrated from labels:

1. A third of the labelled texts are used to fit candidate cutoff *levels*, from lenient to strict.
2. The other two thirds are the holdout set. For each stratum and level, the number of rejected good
   holdout texts gives an exact binomial (Clopper-Pearson) upper bound on the false rejection rate.
3. Each stratum uses the strictest level whose bound does not exceed ``max_risk``.

Fixed-sequence testing of the levels needs no multiple-testing correction, and a Bonferroni
correction is applied across strata. So with probability ``confidence``, all strata simultaneously
reject at most ``max_risk`` of their good texts that pass the base rules. This is the Learn then
Test framework (Angelopoulos et al., 2021), and it assumes that each stratum's labelled texts are a
random sample of that stratum.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    col,
    count_if,
    expr,
    greatest,
    lit,
    map_from_arrays,
    pmod,
    posexplode,
    when,
    xxhash64,
)

from watchbook.llm import signals
from watchbook.llm.batches import batch_to_columns, map_batches, map_texts
from watchbook.llm.signals import COUNT_COLUMNS, SHARE_COLUMNS
from watchbook.operators.skew import LookupTable
from watchbook.workspace import materialize

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

# Cutoffs are multiples of 1 / _HISTOGRAM_BINS. No share exceeds 1, so a cutoff of 1 disables a rule.
_HISTOGRAM_BINS = 200
# Cost of rejecting one good text at each level, measured in correctly rejected bad texts.
_FALSE_REJECT_COSTS = (math.inf, 64, 16, 4, 1)

CutoffLevels = Sequence[Sequence[float]]


@dataclass(frozen=True)
class ScreeningResult:
    """The result of :func:`screen`.

    Attributes:
        verdicts: One row per input row, with ``doc_id``, the ``signals.COUNT_COLUMNS``,
            ``base_failed``, ``kept``, ``stratum``, ``failed_rules`` and the stratum's ``risk_bound``.
        thresholds: One row per calibrated ``stratum``, with its good holdout count (``n_good``),
            false rejection count (``n_rejected``), ``risk_bound`` and ``cutoffs`` by rule.
    """

    verdicts: DataFrame
    thresholds: DataFrame


def failure_rate_upper_bound(failures: int, trials: int, alpha: float) -> float:
    """Return the one-sided Clopper-Pearson upper bound at significance level ``alpha``."""
    if failures >= trials:
        return 1.0
    # Truncate the binomial CDF: terms for smaller counts are negligible at double precision.
    counts = np.arange(max(0, failures - 50 * math.isqrt(failures)), failures + 1)
    log_gamma = np.vectorize(math.lgamma)
    log_binom = (
        math.lgamma(trials + 1) - log_gamma(counts + 1) - log_gamma(trials - counts + 1)
    )
    low, high = failures / trials, 1.0
    while high - low > 1e-12:
        rate = (low + high) / 2
        log_pmf = (
            log_binom + counts * math.log(rate) + (trials - counts) * math.log1p(-rate)
        )
        low, high = (rate, high) if np.exp(log_pmf).sum() > alpha else (low, rate)
    return high


def _select_rule_cutoffs(
    good_rejected: np.ndarray, bad_rejected: np.ndarray
) -> np.ndarray:
    """Select one rule's cutoffs from the counts of good and bad texts rejected at each bin.

    Ties are broken by taking the middle bin, which leaves a margin on both sides. The first level
    takes the most lenient bin instead, so that strata with few labels can still pass calibration.
    """
    bins = []
    for cost in _FALSE_REJECT_COSTS:
        gain = bad_rejected - good_rejected * min(cost, bad_rejected[0] + 1)
        best = (
            np.flatnonzero(gain == gain.max()) if gain.max() > 0 else [_HISTOGRAM_BINS]
        )
        bins += [best[len(best) // 2]] if bins else [best[-1], best[len(best) // 2]]
    return np.minimum.accumulate(bins) / _HISTOGRAM_BINS


def _propose_cutoff_levels(train_df: DataFrame) -> CutoffLevels:
    """Build increasingly strict cutoff sets from a fixed-size histogram by rule, bin and label."""
    bins = array(*(ceil(col(name) * _HISTOGRAM_BINS) for name in SHARE_COLUMNS))
    counts_df = (
        train_df.select(posexplode(bins), "is_good")
        .groupBy("pos", "col", "is_good")
        .count()
    )
    histogram = np.zeros((len(SHARE_COLUMNS), 2, _HISTOGRAM_BINS + 1), np.int64)
    for rule, bin_index, is_good, count in counts_df.collect():
        histogram[rule, int(is_good), bin_index] = count
    rejected = histogram.sum(axis=2, keepdims=True) - histogram.cumsum(axis=2)
    return np.transpose(
        [_select_rule_cutoffs(good, bad) for bad, good in rejected]
    ).tolist()


def _exceeds_cutoffs(cutoffs: Sequence[float]) -> Column:
    return greatest(
        *(col(name) > cutoff for name, cutoff in zip(SHARE_COLUMNS, cutoffs))
    )


def _calibrate_cutoffs(
    good_df: DataFrame, levels: CutoffLevels, max_risk: float, confidence: float
) -> DataFrame:
    """Select each stratum's strictest level within ``max_risk`` on good holdout texts, if any."""
    rejected = array(
        *(count_if(_exceeds_cutoffs(cutoffs)) for cutoffs in levels)
    ).alias("rejected")
    strata_df = materialize(
        good_df.groupBy("stratum").agg(F.count("*").alias("n_good"), rejected)
    )
    alpha = (1 - confidence) / max(strata_df.count(), 1)

    def add_risk_bounds(batches):
        for batch in batches:
            tests = zip(batch["n_rejected"].to_pylist(), batch["n_good"].to_pylist())
            yield {
                **batch_to_columns(batch),
                "risk_bound": [
                    failure_rate_upper_bound(*test, alpha) for test in tests
                ],
            }

    tests_df = strata_df.select(
        "stratum", "n_good", posexplode("rejected").alias("rung", "n_rejected")
    )
    bounds_df = map_batches(
        tests_df, add_risk_bounds, tests_df.columns, "risk_bound double"
    )
    # Levels are nested, so bounds never decrease and each max comes from the strictest passing level.
    max_exprs = (
        F.max(name).alias(name) for name in ("rung", "n_rejected", "risk_bound")
    )
    selected_df = (
        bounds_df.filter(col("risk_bound") <= max_risk)
        .groupBy("stratum", "n_good")
        .agg(*max_exprs)
    )
    cutoffs = map_from_arrays(lit(list(SHARE_COLUMNS)), lit(levels)[col("rung")])
    return selected_df.withColumn("cutoffs", cutoffs).drop("rung")


def screen(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    max_risk: float = 0.05,
    confidence: float = 0.95,
) -> ScreeningResult:
    """Calibrate the quality rules and apply them to ``docs`` (``doc_id``, ``text``).

    ``labels`` must have the columns ``doc_id`` and ``quality`` (0 or 1).

    Every input row is evaluated, including duplicates and null ids; other columns are ignored.
    Null or empty text has no words and fails the base rules. A share equal to its cutoff passes.
    Null is treated as its own stratum. Null labels are ignored, and duplicate texts count as one
    example, which is good if any of its labels is 1. A stratum with too few labels to calibrate any
    level has a null ``risk_bound`` and is filtered by the base rules only.
    """
    input_df = docs.select(
        "doc_id",
        "text",
        col(stratum).alias("stratum"),
        xxhash64("text").alias("text_hash"),
    )
    schema = ", ".join(
        [
            *(f"{name} long" for name in COUNT_COLUMNS),
            *(f"{n} double" for n in SHARE_COLUMNS),
        ]
    )
    base_failed = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    signals_df = map_texts(
        input_df, signals.measure, ["doc_id", "stratum", "text_hash"], schema
    )
    signals_df = materialize(signals_df).withColumn("base_failed", expr(base_failed))

    labelled_df = materialize(
        signals_df.filter("NOT base_failed")
        .join(labels.select("doc_id", "quality").dropna(), "doc_id")
        .groupBy("text_hash", "stratum", *SHARE_COLUMNS)
        .agg(expr("max(int(quality)) = 1 AS is_good"))
    )
    is_train = pmod("text_hash", lit(3)) == 0
    levels = _propose_cutoff_levels(labelled_df.filter(is_train))
    holdout_df = labelled_df.filter(~is_train & col("is_good"))
    thresholds = LookupTable(
        _calibrate_cutoffs(holdout_df, levels, max_risk, confidence), ["stratum"]
    )

    failed_rules = array(
        *(when(col(name) > col("cutoffs")[name], name) for name in SHARE_COLUMNS)
    )
    evaluated_df = thresholds.onto(signals_df).withColumn(
        "failed_rules", array_compact(failed_rules)
    )
    passes_rules = expr("NOT base_failed AND size(failed_rules) = 0 AS kept")
    columns = (
        "doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        passes_rules,
        "stratum",
        "failed_rules",
        "risk_bound",
    )
    return ScreeningResult(evaluated_df.select(*columns), thresholds.table)
