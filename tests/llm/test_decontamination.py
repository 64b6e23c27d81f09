"""Tests that compare benchmark decontamination with a brute-force search."""

import random
import re

import numpy as np
import pytest

from tests.llm.samples import (
    documents,
    sort_rows,
    ascii_lower,
    generate_text,
    records,
    positions_to_spans,
    table,
    with_conflicting_columns,
    with_edge_case_rows,
)
from watchbook.llm.decontamination import WuManber, find_contamination


def terms(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))


def brute_force_contamination(doc_id, text, items, window):
    words = terms(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_terms in (
        (item_id, terms(item)) for item_id, item in items if terms(item)
    ):
        n = min(window, len(item_terms))
        ngrams = {item_terms[i : i + n] for i in range(len(item_terms) - n + 1)}
        for start in (i for i in range(len(words)) if words[i : i + n] in ngrams):
            hit_positions |= {*range(start, start + n)}
            matched_ids.add(item_id)
    return {
        "doc_id": doc_id,
        "n_words": len(words),
        "n_hit": len(hit_positions),
        "contaminated": bool(hit_positions),
        "hit_spans": positions_to_spans(hit_positions),
        "item_ids": sorted(map(str, matched_ids - {None})),
    }


@pytest.mark.parametrize("window, bytes_per_pass", [(10, 2**20), (6, 250), (1, 2**20)])
def test_finds_all_benchmark_matches(spark, window, bytes_per_pass):
    rng = random.Random(window)

    def make_text(n_words):
        return "".join(
            rng.choice("aAé") + rng.choice([" ", "-", "\n_"]) for _ in range(n_words)
        )

    passage = generate_text("passage", 14)
    items = [(n, make_text(14)) for n in range(12)] + [
        (20, "Two, WORDS!"),
        (21, "one"),
        (22, passage),
    ]
    items += [
        (None, "école İ"),
        (23, None),
        (24, " ?! "),
        (22, passage),
        (100, passage),
    ]
    split_passage_rows = [
        (100, " ".join(terms(passage)[:5])),
        (101, " ".join(terms(passage)[5:10])),
    ]
    rows = with_edge_case_rows(
        [*((n, make_text(n)) for n in range(60)), *split_passage_rows]
    )
    rows.append((102, f"{generate_text('long', 30_000)} {passage.upper()}"))
    docs = with_conflicting_columns(documents(spark, rows), "n_hit", "item_ids")
    keep_columns = ["doc_id", "n_hit"]
    benchmark = table(spark, "item_id long, text string", items)
    actual = find_contamination(docs, benchmark, window, keep_columns, bytes_per_pass)
    expected = [brute_force_contamination(*row, items, window) for row in rows]
    assert sort_rows(records(actual)) == sort_rows(expected)


def test_empty_benchmark_flags_no_documents(spark):
    actual = find_contamination(
        documents(spark, [(1, "some text")]), table(spark, "benchmark", [])
    )
    assert records(actual) == [brute_force_contamination(1, "some text", [], 10)]


def test_shift_table_skips_most_positions(monkeypatch):
    ids = np.random.default_rng(0).integers(0, 1000, 100_000, np.int32)
    matcher = WuManber(ids[500:600].reshape(10, 10), np.arange(10))
    probe_counts = []
    original_block_hash = matcher._block_hash

    def block_hash_spy(ids, ends):
        probe_counts.append(len(ends))
        return original_block_hash(ids, ends)

    monkeypatch.setattr(matcher, "_block_hash", block_hash_spy)
    starts = np.concatenate([starts for starts, _ in matcher.search(ids)])
    assert sorted(starts) == list(range(500, 600, 10))
    assert sum(probe_counts) < len(ids) / 6
