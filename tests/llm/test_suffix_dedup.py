"""Compare passage deduplication with a brute-force sliding-window reference."""

import random
from collections import Counter

import pytest
import xxhash

from tests.llm.samples import (
    documents,
    sort_rows,
    generate_text,
    records,
    positions_to_spans,
    with_conflicting_columns,
    with_edge_case_rows,
    split_words,
)
from watchbook.llm.suffix_dedup import remove_repeated_passages


def precedence(row):
    doc_id, text = row
    return (
        doc_id is None,
        doc_id or 0,
        xxhash.xxh64_intdigest((text or "").encode(), 42) ^ 2**63,
    )


def brute_force_dedup(rows, window_size):
    words_by_row = {
        row: tuple(split_words(row[1])) for row in sorted(rows, key=precedence)
    }
    windows = {
        row: [words[i : i + window_size] for i in range(len(words) - window_size + 1)]
        for row, words in words_by_row.items()
    }
    counts = Counter(w for group in windows.values() for w in group)
    seen = set()
    results = {}
    for row, words in words_by_row.items():
        duplicated, removed = set(), set()
        for start, window in enumerate(windows[row]):
            duplicated.update(
                range(start, start + window_size) if counts[window] > 1 else ()
            )
            removed.update(range(start, start + window_size) if window in seen else ())
            seen.add(window)
        remaining = [word for i, word in enumerate(words) if i not in removed]
        results[row] = (
            row[0],
            len(words),
            len(duplicated),
            len(removed),
            positions_to_spans(removed),
            remaining,
        )
    return sort_rows(results[row] for row in rows)


def normalize_result(result_df):
    rows = (tuple(row.values()) for row in records(result_df))
    return sort_rows((*row[:-1], split_words(row[-1])) for row in rows)


@pytest.mark.parametrize(
    "size, seed_words, slice_size",
    [(12, 4, 1024), (12, 3, 2), (9, 9, 3), (10, 1, 50), (1, 1, 9)],
)
def test_dedup_matches_reference_on_small_vocabulary(
    spark, size, seed_words, slice_size
):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    rng = random.Random(size)
    # The last two words differ only in a byte that the suffix-selection hash ignores.
    vocabulary = [
        "a",
        "a",
        "a",
        "a!",
        "a!",
        "a\x01",
        "eightbytXeightbyt",
        "eightbytYeightbyt",
    ]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randrange(300))) for _ in range(60)]
    rows = with_edge_case_rows(list(enumerate(texts)))
    docs_df = documents(session, rows)
    result_df = remove_repeated_passages(
        docs_df, size, seed_words, slice_size=slice_size
    )
    assert normalize_result(result_df) == brute_force_dedup(rows, size)


def test_dedup_handles_shared_passages_duplicates_and_long_texts(spark):
    passage = generate_text("shared", 80)
    below_min = generate_text("short", 49)
    at_min = generate_text("exact", 50)
    texts = [
        f"{generate_text(n, n)} {passage}\n{generate_text(-n, 60)}"
        for n in range(1, 40)
    ]
    texts += [f"{n}a {part} {n}z" for n in range(2) for part in (below_min, at_min)]
    texts += [
        texts[0],
        passage.replace(" ", "\t "),
        passage.upper(),
        generate_text("twice", 60) * 3,
    ]
    texts += [f"{generate_text('long', 160_000)} {passage}", "tick tock " * 20_000]
    rows = with_edge_case_rows(list(enumerate(texts)))
    docs_df = with_conflicting_columns(
        documents(spark, rows), "n_words", "seed", "start"
    )
    result_df = remove_repeated_passages(
        docs_df, keep=["doc_id", "n_words"], slice_size=16
    )
    assert normalize_result(result_df) == brute_force_dedup(rows, 50)


def test_dedup_preserves_whitespace_in_remaining_text(spark):
    texts = ["a b c", " x\n\na b c\ty ", "z  a b c\n", " a b c ", "  untouched \n"]
    docs_df = documents(spark, list(enumerate(texts)))
    result_df = remove_repeated_passages(docs_df, 3, 2, ["doc_id", "lang"])
    actual = [(row.text, row.lang) for row in sorted(result_df.collect())]
    assert actual == [
        (text, "en") for text in ("a b c", " x\n\ny ", "z", "", "  untouched \n")
    ]
