"""Document classifier with empirical Bayes priors estimated from each document's site.

Logistic regression on surface signals and word stems predicts log odds for each text. The resulting
probabilities are aggregated by host and by section within a host. Host rates are shrunk towards the
corpus rate, and section rates towards their host's rate. The shrinkage strength is estimated from
the corpus by nested ANOVA, so when between-site variance is low, a few pages barely affect a site's
prior. The leave-one-out section rate then replaces the classifier's training prior.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    exp,
    expr,
    greatest,
    least,
    lit,
    log,
    nvl,
    struct,
    when,
    xxhash64,
)

from watchbook.llm import signals
from watchbook.llm.batches import (
    Batches,
    Columns,
    map_batches,
    map_texts,
    slice_text_batches,
)
from watchbook.llm.hierarchy import hierarchical_totals
from watchbook.llm.words import (
    ALPHABETIC,
    TokenizedBatch,
    split_at_offsets,
    splitmix64,
    encode_utf8,
)
from watchbook.operators.skew import LookupTable, top_n_per_group
from watchbook.workspace import materialize

# Knots for a piecewise-linear encoding of each share, so the model can fit nonlinear effects.
_KNOTS = np.array([0, 0.02, 0.05, 0.1, 0.2, 0.35, 0.5, 0.7, 0.85, 1])
# Stems are word prefixes of these byte lengths. Shorter words include their trailing delimiter.
_STEM_BYTES = (4, 5, 6, 8)
# Chi-squared critical value: a stem independent of the label reaches it with probability 1e-6.
_SIGNIFICANCE_THRESHOLD = 24
_RIDGE_PENALTY = 0.3
_LEVELS = ("host", "section")
_PRIOR_STRENGTH_BOUNDS = (1.0, 1e6)


def _extract_stems(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return hashed word stems and the text index of each. Stems are robust to inflection."""
    words = TokenizedBatch(texts, ALPHABETIC)
    sizes = words.ends - words.starts + 1
    # Avoid duplicate stems for short words that fit within several prefix lengths.
    masks = [(n, sizes > prev_length) for prev_length, n in pairwise([0, *_STEM_BYTES])]
    stems = [
        words.eight_bytes(words.starts[mask], np.minimum(sizes[mask], n))
        for n, mask in masks
    ]
    doc_indices = [words.owners[mask] for _, mask in masks]
    return splitmix64(np.concatenate(stems)).view(np.int64), np.concatenate(doc_indices)


def _extract_features(texts: pa.Array, cues: Sequence[int]) -> np.ndarray:
    metrics, (stems, doc_indices) = signals.measure(texts), _extract_stems(texts)
    shares = np.column_stack([metrics[name] for name in signals.SHARE_COLUMNS])
    basis = np.clip((shares[:, :, None] - _KNOTS[:-1]) / np.diff(_KNOTS), 0, 1)
    stem_indices = pc.index_in(stems, pa.array(cues, pa.int64())).fill_null(len(cues))
    has_stem = np.zeros((len(texts), len(cues) + 1), np.float32)
    has_stem[doc_indices, stem_indices.to_numpy()] = 1
    log_length = np.log1p(metrics["n_words"]) / 10
    columns = [
        np.ones(len(texts)),
        log_length,
        basis.reshape(len(texts), -1),
        has_stem[:, :-1],
    ]
    return np.column_stack(columns).astype(np.float32)


def _extract_packed_features(texts: pa.Array, cues: Sequence[int]) -> Columns:
    features = _extract_features(texts, cues)
    return {
        "features": split_at_offsets(
            features.ravel(), np.arange(len(texts) + 1) * features[0].nbytes
        )
    }


def _count_stems(batches: Batches) -> Iterator[Columns]:
    """Count the labelled texts and the positive texts that contain each stem, per target."""
    for batch in slice_text_batches(batches):
        stem_docs = pa.table(list(_extract_stems(batch["text"])), ["stem", "owner"])
        stem_docs = stem_docs.group_by(["stem", "owner"], use_threads=False).aggregate(
            []
        )
        encoded = stem_docs["stem"].combine_chunks().dictionary_encode()
        stem_ids = encoded.indices.to_numpy()
        n_stems = len(encoded.dictionary)
        for target, labels in enumerate(np.array(batch["labels"].to_pylist()).T):
            doc_labels = labels[stem_docs["owner"].to_numpy()]
            yield {
                "target": np.full(n_stems, target),
                "stem": encoded.dictionary,
                "n": np.bincount(stem_ids[doc_labels >= 0], minlength=n_stems),
                "positive": np.bincount(stem_ids[doc_labels > 0], minlength=n_stems),
            }


def _select_stem_features(
    sample_df: DataFrame, base_rates: Sequence[float], max_stems: int
) -> list[int]:
    """Select up to ``max_stems`` significant stems per target, ranked by chi-squared score."""
    scores_df = (
        map_batches(
            sample_df, _count_stems, [], "target int, stem long, n long, positive long"
        )
        .groupBy("target", "stem")
        .agg(F.sum("n").alias("n"), F.sum("positive").alias("positive"))
        .withColumn("rate", lit(list(base_rates))[col("target")])
        # Add 1 to the variance so that stems seen only once or twice do not get inflated scores.
        .withColumn(
            "score", expr("pow(positive - n * rate, 2) / (n * rate * (1 - rate) + 1)")
        )
        .filter(col("score") >= _SIGNIFICANCE_THRESHOLD)
    )
    top_df = top_n_per_group(
        scores_df, ["target"], [desc("score"), "stem"], max_stems, "place"
    )
    return sorted({row.stem for row in top_df.collect()})


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _fit_logistic_regression(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit ridge logistic regression using Newton's method with a backtracking line search."""

    def loss(weights: np.ndarray) -> float:
        margins = (2 * labels - 1) * (features @ weights)
        return np.logaddexp(0, -margins).sum() + _RIDGE_PENALTY / 2 * weights @ weights

    weights = np.zeros(features.shape[1], np.float32)
    for _ in range(50):
        probabilities = _sigmoid(features @ weights)
        gradient = (probabilities - labels).astype(
            np.float32
        ) @ features + _RIDGE_PENALTY * weights
        scaled = features * np.sqrt(probabilities * (1 - probabilities))[:, None]
        hessian = scaled.T @ scaled + _RIDGE_PENALTY * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient).astype(np.float32)
        if gradient @ step < 1e-3:
            break
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
    return weights


@dataclass(frozen=True)
class Classifier:
    """One logistic regression model per target, over a shared feature set.

    Attributes:
        cues: Hashes of the stems selected as features.
        weights: Coefficient matrix with one column per target.
        base_rates: Fraction of positive labels in each model's training data.
    """

    targets: tuple[str, ...]
    cues: tuple[int, ...]
    weights: np.ndarray
    base_rates: tuple[float, ...]

    def score(self, texts: pa.Array) -> Columns:
        """Return ``has_words`` and per-target ``log_odds``, computed over each full text."""
        features = _extract_features(texts, self.cues).astype(np.float64)
        return {
            "has_words": features[:, 1] > 0,
            "log_odds": (features @ self.weights).tolist(),
        }


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    targets: Sequence[str] = ("quality",),
    max_examples: int = 20_000,
    max_stems: int = 128,
) -> Classifier:
    """Fit on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, 0 or 1 per target).

    The training sample is the ``max_examples`` labelled ids with the smallest hashes. Fixed-width
    feature vectors, rather than texts, are collected to the driver. A null label excludes the
    example for that target only. Duplicate ids are reduced to their maximum label and one of their
    texts. With no training examples, the model predicts a probability of 0.5 for every text.
    """
    label_array = array(
        *(nvl(F.max(col(name).cast("int")), lit(-1)) for name in targets)
    )
    deduped_df = (
        labels.dropna(subset="doc_id")
        .groupBy("doc_id")
        .agg(label_array.alias("labels"))
    )
    label_lookup = LookupTable(
        deduped_df.orderBy(xxhash64("doc_id")).limit(max_examples), ["doc_id"]
    )
    sample_df = materialize(
        label_lookup.onto(docs.select("doc_id", "text"), "inner")
        .groupBy("doc_id", "labels")
        .agg(F.max("text").alias("text"))
    )
    rate_exprs = (
        f"(count_if(labels[{i}] > 0) + 1) / (count_if(labels[{i}] >= 0) + 2)"
        for i in range(len(targets))
    )
    base_rates = tuple(sample_df.selectExpr(*rate_exprs).first())
    cues = _select_stem_features(sample_df, base_rates, max_stems)

    featurize = partial(_extract_packed_features, cues=cues)
    examples = map_texts(
        sample_df, featurize, ["doc_id", "labels"], "features binary"
    ).toArrow()
    examples = examples.sort_by("doc_id")
    n_features = _extract_features(pa.array([""]), cues).shape[1]
    feature_bytes, _ = encode_utf8(examples["features"].combine_chunks())
    features = np.frombuffer(feature_bytes, np.float32).reshape(-1, n_features)
    label_matrix = np.array(examples["labels"].to_pylist()).reshape(-1, len(targets))
    weights = [
        _fit_logistic_regression(features[y >= 0], np.sign(y[y >= 0]))
        for y in label_matrix.T
    ]
    return Classifier(tuple(targets), tuple(cues), np.column_stack(weights), base_rates)


def estimate_prior_strengths(sums: Mapping[str, float]) -> tuple[float, float]:
    """Estimate the host and section prior strengths, as pseudo-counts of pages.

    Each is the within-section variance divided by the variance between hosts or between sections of
    a host, respectively. Variance components are estimated by the method of moments for an
    unbalanced nested design (Searle et al., 1992).
    """

    def safe_ratio(numerator: float, denominator: float) -> float:
        return max(numerator, 0) / denominator if denominator > 1e-6 else 0

    n = sums["n"]
    n_hosts = sums["n_hosts"]
    n_sections = sums["n_sections"]
    within_var = safe_ratio(sums["squares"] - sums["by_section"], n - n_sections)
    section_var = safe_ratio(
        sums["by_section"] - sums["by_host"] - (n_sections - n_hosts) * within_var,
        n - sums["nested"],
    )
    section_term = (sums["nested"] - safe_ratio(sums["section_sizes"], n)) * section_var
    explained = (n_hosts - 1) * within_var + section_term
    host_var = safe_ratio(
        sums["by_host"] - safe_ratio(sums["total"] ** 2, n) - explained,
        n - safe_ratio(sums["host_sizes"], n),
    )
    low, high = _PRIOR_STRENGTH_BOUNDS
    return tuple(
        min(max(within_var / v, low), high) if v else high
        for v in (host_var, section_var)
    )


def _compute_moments(
    sections_df: DataFrame, sum_index: int, sum_sq_index: int
) -> dict[str, float]:
    """Aggregate one target's statistics for :func:`estimate_prior_strengths`.

    ``sum_index`` and ``sum_sq_index`` locate its sum and sum of squares in the totals arrays.
    """
    n, n_host = "section_total[0]", "host_total[0]"
    terms = {
        "n": n,
        "n_sections": "1",
        "n_hosts": f"{n} / {n_host}",
        "total": f"section_total[{sum_index}]",
        "squares": f"section_total[{sum_sq_index}]",
        "by_section": f"pow(section_total[{sum_index}], 2) / {n}",
        "by_host": f"section_total[{sum_index}] * host_total[{sum_index}] / {n_host}",
        "nested": f"{n} * {n} / {n_host}",
        "section_sizes": f"{n} * {n}",
        "host_sizes": f"{n} * {n_host}",
    }
    sum_exprs = (f"nvl(sum({term}), 0) AS {name}" for name, term in terms.items())
    return (
        sections_df.filter(f"host IS NOT NULL AND {n} > 0")
        .selectExpr(*sum_exprs)
        .first()
        .asDict()
    )


def _smoothed_mean(
    total: Column, count: Column, prior: Column | float, strength: float
) -> Column:
    """Return the mean shrunk towards ``prior``, using ``strength`` as the pseudo-count."""
    return (greatest(total, lit(0.0)) + prior * strength) / (count + strength)


def _log_odds(rate: Column) -> Column:
    rate = least(greatest(rate, lit(1e-6)), lit(1 - 1e-6))
    return log(rate / (1 - rate))


def classify(
    texts: DataFrame, classifier: Classifier, keep_columns: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Score each row of ``texts`` (``text``, ``host``, ``section``) for every target.

    Returns one row per input row, including duplicates, with ``keep_columns`` and four
    probabilities per target: ``<target>_by_text``, the smoothed rates ``<target>_of_host`` and
    ``<target>_of_section``, and the posterior ``<target>``. These replace columns of the same name.

    Null or empty texts do not contribute to site statistics, and their text-only and posterior
    probabilities are null. Rows with a null host and single-page sites fall back to the corpus
    rate. A null section is treated as its own section.
    """
    n_targets = len(classifier.targets)
    suffixes = ("_by_text", "_of_host", "_of_section", "")
    output_names = {
        f"{target}{suffix}".lower()
        for target in classifier.targets
        for suffix in suffixes
    }
    row = struct(
        *(f"`{name}`" for name in keep_columns if name.lower() not in output_names)
    ).alias("row")
    input_df = texts.select(row, "text", *_LEVELS)
    schema = "has_words boolean, log_odds array<double>"
    scored_df = map_texts(input_df, classifier.score, ["row", *_LEVELS], schema)
    stats_df = materialize(scored_df).selectExpr(
        "*",
        "transform(log_odds, x -> if(has_words, 1 / (1 + exp(-x)), 0)) AS chances",
        "array(double(has_words)) || chances || transform(chances, x -> x * x) AS vote",
    )
    totals = LookupTable(
        hierarchical_totals(stats_df, _LEVELS, "vote", 1 + 2 * n_targets), _LEVELS
    )

    def leave_one_out(level: str, index: int) -> Column:
        return expr(f"if(host IS NULL, 0, {level}_total[{index}] - vote[{index}])")

    columns = []
    for i, (target, base_rate) in enumerate(
        zip(classifier.targets, classifier.base_rates)
    ):
        total_expr = f"(nvl(sum(section_total[{1 + i}]), 0) + {base_rate}D)"
        corpus_rate_df = totals.table.selectExpr(
            f"{total_expr} / (nvl(sum(section_total[0]), 0) + 1)"
        )
        rates = [lit(corpus_rate_df.first()[0])]
        strengths = estimate_prior_strengths(
            _compute_moments(totals.table, 1 + i, 1 + n_targets + i)
        )
        for level, strength in zip(_LEVELS, strengths):
            rates.append(
                _smoothed_mean(
                    leave_one_out(level, 1 + i),
                    leave_one_out(level, 0),
                    rates[-1],
                    strength,
                )
            )
        posterior_log_odds = (
            col("log_odds")[i] - _log_odds(lit(base_rate)) + _log_odds(rates[-1])
        )
        text_probability, posterior = (
            when(col("has_words"), probability)
            for probability in (col("chances")[i], 1 / (1 + exp(-posterior_log_odds)))
        )
        values = (text_probability, *rates[1:], posterior)
        columns += [
            value.alias(f"{target}{suffix}") for suffix, value in zip(suffixes, values)
        ]
    return totals.onto(stats_df).select("row.*", *columns)
