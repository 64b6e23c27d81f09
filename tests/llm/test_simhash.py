"""Tests that validate SimHash near-duplicate groups against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.llm.samples import (
    documents,
    sort_rows,
    ascii_lower,
    generate_text,
    table,
    with_conflicting_columns,
    with_edge_case_rows,
    split_words,
)
from watchbook.llm import components
from watchbook.llm.components import EDGES, connected_components
from watchbook.llm.simhash import (
    PopcountGrids,
    drop_near_duplicates,
    link_fingerprints,
    find_near_duplicate_groups,
)


def fingerprint(text):
    words = split_words(ascii_lower(text))
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles], "u8"
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_components(fingerprints, max_distance):
    groups = {fp: {fp} for fp in fingerprints}
    for a, b in combinations(groups, 2):
        if ((a ^ b) % 2**64).bit_count() <= max_distance and groups[a] is not groups[b]:
            groups.update(dict.fromkeys(merged := groups[a] | groups[b], merged))
    return groups


@pytest.fixture(scope="module")
def rows():
    originals = [generate_text(n, 700) for n in range(6)]
    variants = [
        f"{text.upper()} {generate_text(n, n)}"
        for text in originals
        for n in range(1, 12)
    ]
    return with_edge_case_rows(
        list(enumerate([*originals, *variants, generate_text("long", 300_000)], -5))
    )


def test_fingerprints_and_components_match_brute_force(spark, rows):
    fingerprints = [
        (doc_id, fingerprint(text))
        for doc_id, text in [*rows, (None, "only a null id")]
    ]
    groups = brute_force_components({fp for _, fp in fingerprints}, 3)
    assert max(map(len, groups.values())) > 3

    def get_min_doc_id(member_fp):
        return min(
            (
                doc_id
                for doc_id, fp in fingerprints
                if fp in groups[member_fp] and doc_id is not None
            ),
            default=None,
        )

    docs = with_conflicting_columns(
        documents(spark, [*rows, (None, "only a null id")]), "fingerprint", "root"
    )
    actual = map(tuple, find_near_duplicate_groups(docs).collect())
    assert sort_rows(actual) == sort_rows(
        (doc_id, f"{fp:016x}", get_min_doc_id(fp)) for doc_id, fp in fingerprints
    )


def test_deduplication_keeps_one_row_per_group(spark, rows):
    docs = with_conflicting_columns(documents(spark, rows), "row", "place")
    deduped_df = drop_near_duplicates(docs)
    groups = brute_force_components({fingerprint(text) for _, text in rows}, 3)
    assert deduped_df.columns == docs.columns
    retained = [
        (row.doc_id, min(groups[fingerprint(row.text)])) for row in deduped_df.collect()
    ]
    assert sorted(root for _, root in retained) == sorted(
        {min(group) for group in groups.values()}
    )
    assert {-5, -4, -3, -2, -1, 0, 9000} <= {doc_id for doc_id, _ in retained}


@pytest.mark.parametrize(
    "distance, segment_bits, tile_size", [(3, 2, 2048), (3, 8, 3), (4, 4, 5), (1, 2, 1)]
)
def test_grid_join_components_match_brute_force(
    spark, distance, segment_bits, tile_size
):
    rng = random.Random(distance)
    values = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(20))]
    for _ in range(600):
        flipped_bits = rng.sample(range(64), rng.randint(1, distance + 1))
        values.append(rng.choice(values) ^ sum(1 << bit for bit in flipped_bits))
    signed_values = {value - (value >> 63 << 64) for value in values}
    fingerprints = table(spark, "fingerprint long", zip(signed_values))
    edges = link_fingerprints(
        fingerprints, PopcountGrids(distance, segment_bits), tile_size
    )
    expected = {
        (fp, min(group))
        for fp, group in brute_force_components(signed_values, distance).items()
        if fp != min(group)
    }
    assert sorted(map(tuple, connected_components(edges).collect())) == sorted(expected)


@pytest.mark.parametrize("segment_bits", [2, 4, 16, 64])
def test_embedding_hamming_distance_equals_popcount_manhattan_distance(segment_bits):
    values = np.random.default_rng(0).integers(0, 2**64, (2, 500), np.uint64)
    popcounts = (
        np.unpackbits(values.view(np.uint8))
        .reshape(2, 500, -1, segment_bits)
        .sum(3, int)
    )
    left, right = PopcountGrids(1, segment_bits).embed(values)
    manhattan = abs(popcounts[0] - popcounts[1]).sum(axis=1)
    assert (np.bitwise_count(left ^ right) == manhattan).all()
    assert (manhattan <= np.bitwise_count(values[0] ^ values[1])).all()


def test_merges_components_spanning_multiple_tasks(spark, monkeypatch):
    monkeypatch.setattr(components, "_EDGES_PER_FOREST", 64)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "16")
    path = random.Random(0).sample(range(1000, 1300), 300)
    edges = [sorted(pair, reverse=True) for pair in zip(path, path[1:])]
    edges += [(999, leaf) for leaf in range(200)]
    actual = dict(connected_components(table(session, EDGES, edges)).collect())
    assert actual == dict.fromkeys(range(1001, 1300), 1000) | dict.fromkeys(
        [*range(1, 200), 999], 0
    )
