"""Tests for risk-controlled quality rules. The low-quality texts are synthetic."""

import math
import random
from collections import Counter

import pytest

from tests.llm.samples import (
    documents,
    sort_rows,
    generate_text,
    records,
    table,
    with_conflicting_columns,
    with_edge_case_rows,
    split_words,
)
from watchbook.llm.quality_rules import screen, failure_rate_upper_bound


def expected_base_metrics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(5)
    }
    failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    n_dup_lines = len(lines) - len(set(lines))
    metrics = (
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
    )
    return (doc_id, *metrics, failed, not failed)


@pytest.mark.parametrize("failures, trials", [(0, 1), (0, 59), (3, 40), (20, 300)])
def test_upper_bound_matches_exact_binomial_bound(failures, trials):
    rate = failure_rate_upper_bound(failures, trials, 0.05)
    counts = range(failures + 1)
    terms = (
        math.comb(trials, k) * rate**k * (1 - rate) ** (trials - k) for k in counts
    )
    assert sum(terms) == pytest.approx(0.05)


def test_upper_bound_edge_cases():
    assert (
        failure_rate_upper_bound(0, 0, 0.05)
        == failure_rate_upper_bound(7, 7, 0.05)
        == 1
    )
    normal_approx = 0.01 + 1.645 * math.sqrt(0.01 * 0.99 / 10**7)
    assert failure_rate_upper_bound(10**5, 10**7, 0.05) == pytest.approx(
        normal_approx, rel=1e-4
    )


def test_applies_only_base_rules_without_labels(spark):
    boundary_text = "a b c d e " + " ".join(map(str, range(40))) + " a b c d e"
    rows = with_edge_case_rows(
        [(1, generate_text(1, 9)), (2, generate_text(2, 10)), (3, boundary_text)]
    )
    rows.append((4, generate_text(4, 250_000)))
    docs = with_conflicting_columns(
        documents(spark, rows), "kept", "n_words", "stratum", "quality"
    )
    result_df = screen(docs, table(spark, "labels", [])).verdicts
    actual = [tuple(row.values())[:8] for row in records(result_df)]
    assert sort_rows(actual) == sort_rows(expected_base_metrics(*row) for row in rows)


def test_false_rejection_rate_is_bounded_per_stratum_on_unlabelled_texts(spark):
    rng, rows, ground_truth = random.Random(3), [], {}
    for lang, n_docs in (("en", 900), (None, 900), ("de", 900), ("fr", 30)):
        for _ in range(n_docs):
            doc_id, is_good = len(rows), rng.random() < 0.7
            text = generate_text(doc_id, 60)
            if not is_good:
                text = rng.choice([text.upper(), text.replace(" ", "### ")])
            elif lang == "de" and rng.random() < 0.15:
                text = text.upper()
            rows.append((doc_id, text, lang))
            ground_truth[doc_id] = is_good
    labels = [
        (n, int(is_good) if n % 3 else None, None)
        for n, is_good in ground_truth.items()
    ]
    result = screen(documents(spark, rows), table(spark, "labels", labels * 2))

    held_out = [row for row in records(result.verdicts) if row["doc_id"] % 3 == 0]
    counts = Counter(
        (row["stratum"], ground_truth[row["doc_id"]], row["kept"]) for row in held_out
    )
    for lang in ("en", None, "de", "fr"):
        assert counts[lang, True, False] <= 0.05 * counts[lang, True, True]
    assert (
        counts["en", False, True]
        == counts[None, False, True]
        == counts["fr", False, False]
        == 0
    )
    assert counts["de", False, False] > 0

    thresholds = {row.stratum: row for row in result.thresholds.collect()}
    assert set(thresholds) == {"en", None, "de"}
    uppercase_cutoffs = {
        lang: row.cutoffs["upper_case_share"] for lang, row in thresholds.items()
    }
    assert uppercase_cutoffs["en"] < uppercase_cutoffs["de"]
    for row in thresholds.values():
        assert row.risk_bound == pytest.approx(
            failure_rate_upper_bound(row.n_rejected, row.n_good, 0.05 / 4)
        )


def test_duplicate_texts_are_insufficient_to_calibrate_thresholds(spark):
    docs = documents(spark, [(n, generate_text(n % 3, 40)) for n in range(900)])
    labels = table(spark, "labels", [(n, 1, 0) for n in range(900)])
    assert screen(docs, labels).thresholds.isEmpty()
