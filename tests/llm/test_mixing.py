"""Tests for mixing sources to target weights."""

from collections import Counter, defaultdict
from functools import partial
from itertools import cycle

import numpy as np
import pytest

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    records,
    with_conflicting_columns,
    split_words,
)
from tests.support import to_multiset
from watchbook.llm.mixing import (
    sample_capped_counts,
    mix_sources,
    permute,
    weights_in_turn,
)

WEIGHT_FN = partial(weights_in_turn, weights=(3, 1, 2))


def make_numbered_text(doc_id, n_words):
    return " " + "".join(f"{doc_id}:{n}" + " \n"[n % 2] for n in range(n_words))


@pytest.fixture(scope="module")
def rows():
    sources = cycle(["hot", "hot", "hot", "Z", "é", None, "", "😀", "￮"])
    base_rows = [
        (n, make_numbered_text(n, n * 7 % 45), "en", next(sources)) for n in range(200)
    ]
    edge_cases = [
        (500 + n, text, None, "odd") for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    extra_rows = [
        (None, "no id", "en", "Z"),
        (7, "same id", "en", "Z"),
        (600, None, "en", "empty"),
    ]
    return [
        *base_rows,
        *edge_cases,
        *extra_rows,
        base_rows[1],
        base_rows[1],
        (601, make_numbered_text(601, 9000), "en", "hot"),
    ]


def build_mix(docs, seed=0):
    return mix_sources(
        docs, WEIGHT_FN, 1.5, 2, block_words=16, shard_blocks=8, seed=seed
    )


@pytest.fixture(scope="module")
def docs(spark, rows):
    return with_conflicting_columns(
        documents(spark, rows), "size", "start", "row", "key", "spans", "weight"
    )


@pytest.fixture(scope="module")
def mix(docs):
    return build_mix(docs)


def expected_targets(rows):
    word_counts = Counter()
    for _, text, _, source in rows:
        word_counts[source] += len(split_words(text))
    weights = dict(
        zip(sorted(word_counts, key=lambda s: (s is None, s or "")), cycle((3, 1, 2)))
    )
    targets, budget = {}, 1.5 * sum(word_counts.values())
    while True:
        allocations = {
            s: budget * w / sum(weights.values()) for s, w in weights.items()
        }
        if not (
            capped_sources := [
                s for s in allocations if allocations[s] > 2 * word_counts[s]
            ]
        ):
            return targets | allocations
        for source in capped_sources:
            targets[source] = 2 * word_counts[source]
            budget -= targets[source]
            del weights[source]


@pytest.mark.parametrize("size", [1, 2, 3, 4, 5, 64, 1000])
def test_permutation_contains_each_index_once(size):
    permutations = [
        permute(np.arange(size), np.full(size, size), np.full(size, k, "u8"))
        for k in (1, 2)
    ]
    assert sorted(permutations[0]) == sorted(permutations[1]) == list(range(size))
    assert size < 64 or (permutations[0] == permutations[1]).mean() < 0.1


def test_counts_are_multinomial_and_respect_quotas():
    rng = np.random.default_rng(0)
    draws = np.array(
        [sample_capped_counts(np.array([3000, 1000]), 100, rng) for _ in range(4000)]
    )
    assert (draws[:, 0].mean(), draws[:, 0].var()) == pytest.approx(
        (75, 18.75), rel=0.08
    )
    assert sample_capped_counts(np.array([1, 0, 9]), 10, rng).tolist() == [1, 0, 9]


def test_each_source_meets_target_word_count(mix, rows):
    usage = records(mix.usage())
    targets = expected_targets(rows)
    sampled_counts = Counter()
    assert Counter((row["doc_id"], row["size"]) for row in usage) == Counter(
        (doc_id, len(split_words(text))) for doc_id, text, *_ in rows
    )
    for row in usage:
        assert row["target"] == pytest.approx(targets[row["source"]])
        assert 0 <= row["taken"] <= 2 * row["size"]
        sampled_counts[row["source"]] += row["taken"]
    assert all(
        abs(sampled_counts[source] - target) <= 0.5
        for source, target in targets.items()
    )


def test_slots_are_contiguous_and_blocks_are_unique_per_epoch(mix):
    blocks = records(mix.blocks)
    slots_by_shard = defaultdict(list)
    assert len({(row["source"], row["epoch"], row["block"]) for row in blocks}) == len(
        blocks
    )
    for row in blocks:
        slots_by_shard[row["shard"]].append(row["slot"])
    assert (
        sorted(slots_by_shard) == list(range(len(slots_by_shard)))
        and len(slots_by_shard) > 128
    )
    for slots in slots_by_shard.values():
        assert sorted(slots) == list(range(len(slots))) and 7 <= len(slots) <= 9


def test_output_texts_contain_exactly_the_sampled_words(mix, docs, rows):
    passages = records(mix.passages(docs))
    block_texts = records(mix.block_texts(docs))
    word_counts = Counter(word for row in passages for word in split_words(row["text"]))
    assert word_counts == Counter(
        word for row in block_texts for word in split_words(row["text"])
    )
    assert word_counts.total() == sum(row["taken"] for row in records(mix.usage()))
    partial_block_counts = Counter(
        row["source"] for row in block_texts if len(split_words(row["text"])) != 16
    )
    assert max(partial_block_counts.values()) <= 2
    assert list(passages[0]) == docs.columns
    for row in passages:
        assert any(
            row["text"] in (text or "")
            for doc_id, text, *_ in rows
            if doc_id == row["doc_id"]
        )


def test_mix_depends_on_seed_but_not_row_order_or_partitioning(spark, mix, rows):
    repartitioned_docs = documents(spark, rows[::-1]).repartition(7)
    assert to_multiset(build_mix(repartitioned_docs).usage()) == to_multiset(
        mix.usage()
    )
    assert to_multiset(build_mix(repartitioned_docs, seed=1).usage()) != to_multiset(
        mix.usage()
    )


def test_source_with_null_weight_is_not_sampled(spark):
    docs = documents(spark, [(1, "a b c", "en", "in"), (2, "d e f", "en", "out")])
    mix = mix_sources(
        docs, lambda df: df.selectExpr("*", "if(source = 'in', 1, NULL) AS weight"), 5
    )
    assert set(to_multiset(mix.usage().select("doc_id", "taken"))) == {(1, 6), (2, 0)}
