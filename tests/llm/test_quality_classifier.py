"""Tests for the quality classifier and site priors. Low-quality and toxic texts are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    records,
    table,
    with_conflicting_columns,
)
from watchbook.llm.quality_classifier import (
    classify,
    fit_classifier,
    estimate_prior_strengths,
)

TEXTS_SCHEMA = "doc_id long, text string, host string, section string"


def example(seed):
    """Generate ``(text, quality, toxic)``. Digit-heavy texts are labelled good half of the time."""
    rng = random.Random(seed)
    text = generate_text(seed, 50)
    variants = [(text, 1)] * 3 + [
        (text.upper(), 0),
        (text.replace(" ", " | "), 0),
        (make_ambiguous_text(), seed % 2),
    ]
    (text, quality), toxic = rng.choice(variants), int(rng.random() < 0.2)
    return text + f" Blockhead{generate_text(-seed, 1)}!" * toxic, quality, toxic


def make_ambiguous_text():
    return generate_text(0, 50).replace(" ", " 1234 ")


@pytest.fixture(scope="module")
def classifier(spark):
    texts = [(n, example(n)[0]) for n in range(1500)]
    docs = documents(spark, [*texts, (None, "no id"), (-1, None)])
    labels = [(n, *example(n)[1:]) for n in range(1500)] + [
        (-1, None, None),
        (None, 1, 1),
    ]
    return fit_classifier(
        docs, table(spark, "labels", labels * 2), ["quality", "toxic"], 1200
    )


def test_classifies_held_out_texts_and_edge_cases(spark, classifier):
    rows = [(n, example(n)[0], f"host{n % 7}", None) for n in range(2000, 2300)]
    edge_cases = [
        (None, text, None, "")
        for text in [*EDGE_CASE_TEXTS, generate_text("long", 250_000)]
    ]
    texts = with_conflicting_columns(
        table(spark, TEXTS_SCHEMA, [*rows, rows[0], *edge_cases]),
        "quality",
        "row",
        "vote",
    )
    actual = records(classify(texts, classifier, ["doc_id", "quality", "vote"]))
    assert len(actual) == len(rows) + 1 + len(edge_cases)
    assert sum(row["quality"] is None for row in actual) == 3
    for row in (row for row in actual if row["doc_id"]):
        text, quality, toxic = example(row["doc_id"])
        assert (row["toxic"] > 0.5) == toxic
        assert "1234" in text or (row["quality"] > 0.5) == quality


def test_site_priors_adjust_ambiguous_scores_by_evidence_strength(spark, classifier):
    def make_site_rows(host, section, n_good, n_bad):
        texts = [generate_text(n, 50) for n in range(n_good)] + [
            generate_text(n, 50).upper() for n in range(n_bad)
        ]
        return [(None, text, host, section) for text in texts]

    site_keys = [("good", "a"), ("mixed", "news"), ("tiny", "a"), (None, None)]
    site_keys += [("mixed", "ads"), ("bad", "unseen"), ("alone", "a")]
    rows = [
        (n, make_ambiguous_text(), *site_key) for n, site_key in enumerate(site_keys)
    ]
    for section in "abc":
        rows += make_site_rows("good", section, 30, 1) + make_site_rows(
            "bad", section, 1, 30
        )
    rows += (
        make_site_rows("mixed", "news", 26, 4)
        + make_site_rows("mixed", "ads", 8, 22)
        + make_site_rows("tiny", "a", 1, 0)
    )
    actual = {
        row["doc_id"]: row
        for row in records(classify(table(spark, TEXTS_SCHEMA, rows), classifier))
    }
    probabilities = [actual[n]["quality"] for n in range(6)]
    assert probabilities == sorted(set(probabilities), reverse=True)
    assert probabilities[0] > 0.8 and probabilities[-1] < 0.2
    assert actual[6]["quality"] == pytest.approx(probabilities[3])


def test_prior_strengths_match_variance_ratios():
    normal = np.random.default_rng(0).normal
    host_effects = normal(0, 0.5, (2000, 1, 1))
    section_effects = normal(0, 0.25, (2000, 4, 1))
    values = host_effects + section_effects + normal(0, 1, (2000, 4, 20))
    stats = {
        "n": values.size,
        "n_hosts": 2000,
        "n_sections": 8000,
        "total": values.sum(),
        "squares": (values**2).sum(),
        "by_section": (values.sum(2) ** 2).sum() / 20,
        "by_host": (values.sum((1, 2)) ** 2).sum() / 80,
        "nested": 8000 * 20**2 / 80,
        "section_sizes": 8000 * 20**2,
        "host_sizes": 2000 * 80**2,
    }
    assert estimate_prior_strengths(stats) == pytest.approx((4, 16), rel=0.1)


def test_log_odds_are_zero_without_labels(spark):
    untrained_model = fit_classifier(
        documents(spark, [(1, "some text")]), table(spark, "labels", [])
    )
    assert untrained_model.score(pa.array(["some text"]))["log_odds"] == [[0]]
