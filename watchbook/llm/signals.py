"""Document-level text statistics used by the quality rules and the quality classifier."""

from __future__ import annotations

import string
from itertools import pairwise

import numpy as np
import pyarrow as pa

from watchbook.llm.words import TokenizedBatch

REPEAT_WINDOW = 5

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Ratios in [0, 1], all 0 for a text with no words. Higher values suggest lower quality.
SHARE_COLUMNS = (
    "symbol_share",
    "upper_case_share",
    "digit_share",
    "punctuation_share",
    "dup_line_share",
    "repeat_share",
    "reused_word_share",
    "word_shortness",
    "word_length",
)

_SYMBOLS = b"#*$%&|<>"
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


def _count_lines(text: bytes) -> tuple[int, int]:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines), len(lines) - len(set(lines))


def _count_equal_rows(matrix: np.ndarray) -> np.ndarray:
    """Return, for each row, the total number of times it occurs in the matrix."""
    row_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    rows = pa.Array.from_buffers(
        row_type, len(matrix), [None, pa.py_buffer(matrix.ravel())]
    )
    group_ids = rows.dictionary_encode().indices.to_numpy()
    return np.bincount(group_ids)[group_ids]


def _measure_repetition(words: TokenizedBatch) -> tuple[np.ndarray, np.ndarray]:
    """Count each text's distinct words and the words covered by n-grams repeated within it."""
    word_ids = words.ids()
    term_counts = _count_equal_rows(np.column_stack([words.owners, word_ids]))
    n_distinct = np.bincount(words.owners, 1 / term_counts, len(words.counts)).round()
    starts = words.windows(REPEAT_WINDOW)
    for offset in range(REPEAT_WINDOW):
        starts = starts[term_counts[starts + offset] > 1]
    ngrams = word_ids[starts[:, None] + np.arange(REPEAT_WINDOW)]
    starts = starts[
        _count_equal_rows(np.column_stack([words.owners[starts], ngrams])) > 1
    ]
    return n_distinct, words.count(words.covered(starts, starts + REPEAT_WINDOW))


def measure(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the ``COUNT_COLUMNS`` and ``SHARE_COLUMNS`` signals for each text.

    Words are split on ASCII whitespace. ``word_chars`` counts the code points in words, and
    ``n_symbols`` counts the characters ``#*$%&|<>``. ``n_dup_lines`` counts non-blank lines that
    duplicate an earlier line. ``n_repeat_words`` counts the words covered by repeated 5-grams,
    including the first occurrence.
    """
    words = TokenizedBatch(texts)
    spans = list(pairwise(words.bounds))
    histogram = np.array(
        [np.bincount(words.data[a:b], minlength=256) for a, b in spans], np.int32
    )
    n_lines, n_dup_lines = np.array(
        [_count_lines(words.content[a:b]) for a, b in spans]
    ).T
    n_distinct, n_repeat_words = _measure_repetition(words)

    def count_bytes(byte_values: bytes) -> np.ndarray:
        return histogram[:, list(byte_values)].sum(axis=1)

    def safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return numerator / np.maximum(denominator, 1)

    n_words = words.counts
    word_chars = histogram.sum(axis=1) - count_bytes(b" " + _CONTINUATION_BYTES)
    return {
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": count_bytes(_SYMBOLS),
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": n_repeat_words,
        "symbol_share": safe_ratio(count_bytes(_SYMBOLS), word_chars),
        "upper_case_share": safe_ratio(
            count_bytes(string.ascii_uppercase.encode()), word_chars
        ),
        "digit_share": safe_ratio(count_bytes(string.digits.encode()), word_chars),
        "punctuation_share": safe_ratio(
            count_bytes(string.punctuation.encode()), word_chars
        ),
        "dup_line_share": safe_ratio(n_dup_lines, n_lines),
        "repeat_share": safe_ratio(n_repeat_words, n_words),
        "reused_word_share": safe_ratio(n_words - n_distinct, n_words),
        "word_shortness": safe_ratio(n_words, word_chars),
        "word_length": safe_ratio(word_chars - n_words, word_chars),
    }
