"""Benchmark contamination detection using word-level Wu-Manber multi-pattern search.

The search slides a window over the text and hashes its last two-word *block*. The shift table gives
how far the window can advance before that block could align with any pattern. When the shift is
zero, the hashes of the window's last and first blocks select a bucket of candidate patterns, which
are compared word by word. The scan is vectorized: multiple cursors advance through separate chunks
of a batch together, so each step is a single array lookup.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, octet_length

from watchbook.llm.batches import Columns, group_into_lists, map_texts
from watchbook.llm.keys import DOC_KEY, document_key
from watchbook.llm.words import (
    ALPHANUMERIC_TABLE,
    SPANS_TYPE,
    TokenizedBatch,
    splitmix64,
)
from watchbook.operators.skew import LookupTable
from watchbook.workspace import materialize

_BLOCK_WORDS = 2
_WORDS_PER_CURSOR = 128
_HITS_SCHEMA = f"hit_spans {SPANS_TYPE}, item_ids array<string>"
_OUTPUT_COLUMNS = ("n_words", "n_hit", "contaminated", "hit_spans", "item_ids")

# Sort the spans and merge any that overlap or are adjacent.
_MERGE_SPANS_SQL = f"""
    aggregate(array_sort(concat(hit_spans, _more_spans)), cast(array() AS {SPANS_TYPE}), (done, next) ->
        if(next.start <= try_element_at(done, -1).end,
           array_append(slice(done, 1, size(done) - 1), named_struct(
               'start', element_at(done, -1).start,
               'end', greatest(element_at(done, -1).end, next.end))),
           array_append(done, next)))
"""


class WuManber:
    """Wu-Manber search tables for patterns of equal length.

    Each row of ``windows`` is a pattern of word ids; ``item_indices`` gives its benchmark item.
    """

    def __init__(self, windows: np.ndarray, item_indices: np.ndarray):
        self.length = windows.shape[1]
        self.block = min(_BLOCK_WORDS, self.length)
        self.bits = min(24, max(10, (8 * windows.size).bit_length()))

        patterns, inverse = np.unique(windows, axis=0, return_inverse=True)
        word_ids = patterns.ravel()
        ends = np.arange(1, len(patterns) + 1) * self.length - 1
        max_shift = self.length - self.block + 1
        self.shifts = np.full(2**self.bits, max_shift, np.min_scalar_type(max_shift))
        for shift in reversed(range(max_shift)):
            self.shifts[self._block_hash(word_ids, ends - shift)] = shift

        buckets = self._bucket(word_ids, ends)
        bucket_order = np.argsort(buckets)
        pattern_order = np.argsort(inverse, axis=None)
        self.buckets = buckets[bucket_order]
        self.patterns = patterns[bucket_order]
        pattern_ids = inverse.ravel()[pattern_order]
        self.items = group_into_lists(
            pa.array(item_indices[pattern_order]), pattern_ids, len(patterns)
        ).take(bucket_order)

    def _block_hash(self, word_ids: np.ndarray, ends: np.ndarray) -> np.ndarray:
        block = word_ids[ends - self.block + 1].astype(np.int64) << 32 | word_ids[ends]
        return (splitmix64(block.view(np.uint64)) >> np.uint64(64 - self.bits)).view(
            np.int64
        )

    def _bucket(self, word_ids: np.ndarray, ends: np.ndarray) -> np.ndarray:
        prefix_hash = self._block_hash(word_ids, ends - self.length + self.block)
        return self._block_hash(word_ids, ends) << self.bits | prefix_hash

    def stops(self, word_ids: np.ndarray) -> np.ndarray:
        """Return the end positions of windows with a zero shift. No other window can match."""
        cursors = np.arange(self.length - 1, len(word_ids), _WORDS_PER_CURSOR)
        limits = np.minimum(cursors + _WORDS_PER_CURSOR, len(word_ids))
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[self._block_hash(word_ids, cursors)]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            cursors, limits = cursors[cursors < limits], limits[cursors < limits]
        return np.concatenate(candidates)

    def search(self, word_ids: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all matches as batches of (start positions, pattern indices)."""
        ends = self.stops(word_ids)
        buckets = self._bucket(word_ids, ends)
        starts = ends - self.length + 1
        candidates, bucket_ends = (
            np.searchsorted(self.buckets, buckets, side) for side in ("left", "right")
        )
        while (is_active := candidates < bucket_ends).any():
            starts = starts[is_active]
            candidates = candidates[is_active]
            bucket_ends = bucket_ends[is_active]
            windows = word_ids[starts[:, None] + np.arange(self.length)]
            is_match = (windows == self.patterns[candidates]).all(axis=1)
            yield starts[is_match], candidates[is_match]
            candidates = np.where(is_match, bucket_ends, candidates + 1)


class _Matcher:
    """Match texts against a subset of the benchmark items.

    Each pattern length has its own tables, so short items do not slow the search for longer ones.
    """

    def __init__(self, items: pa.Table, window: int):
        words = TokenizedBatch(items["text"].combine_chunks(), ALPHANUMERIC_TABLE)
        encoded = words.array().dictionary_encode()
        self.vocabulary = encoded.dictionary
        word_ids = encoded.indices.to_numpy()
        self.item_ids = items["item_id"].combine_chunks()
        self.tables = []
        lengths = np.minimum(words.counts, window)
        for length in set(lengths.tolist()) - {0}:
            starts = words.windows(length)
            starts = starts[lengths[words.owners[starts]] == length]
            windows = word_ids[starts[:, None] + np.arange(length)]
            self.tables.append(WuManber(windows, words.owners[starts]))

    def __call__(self, texts: pa.Array) -> Columns:
        words = TokenizedBatch(texts, ALPHANUMERIC_TABLE)
        oov_id = len(self.vocabulary)
        word_ids = (
            pc.index_in(words.array(), self.vocabulary).fill_null(oov_id).to_numpy()
        )
        is_hit = np.zeros(len(words), bool)
        doc_item_pairs = [np.empty((0, 2), np.int64)]
        for table in self.tables:
            for starts, pattern_ids in table.search(word_ids):
                doc_indices = words.owners[starts]
                is_same_doc = doc_indices == words.owners[starts + table.length - 1]
                is_hit |= words.covered(
                    starts[is_same_doc], starts[is_same_doc] + table.length
                )
                matches = np.unique(
                    np.column_stack([doc_indices, pattern_ids])[is_same_doc], axis=0
                )
                item_indices = table.items.take(matches[:, 1])
                doc_indices = matches[
                    pc.list_parent_indices(item_indices).to_numpy(), 0
                ]
                doc_item_pairs.append(
                    np.column_stack([doc_indices, item_indices.flatten().to_numpy()])
                )
        doc_indices, item_indices = np.unique(np.concatenate(doc_item_pairs), axis=0).T
        return {
            "n_words": words.counts,
            "hit_spans": words.spans(is_hit),
            "item_ids": group_into_lists(
                self.item_ids.take(item_indices), doc_indices, len(texts)
            ),
        }


def _build_matchers(
    benchmark: DataFrame, window: int, bytes_per_pass: int
) -> Iterator[_Matcher]:
    items = benchmark.selectExpr("string(item_id) AS item_id", "text").distinct()
    n_bytes = items.agg(F.sum(octet_length("text"))).first()[0] or 1
    n_passes = math.ceil(n_bytes / bytes_per_pass)
    for pass_index in range(n_passes):
        pass_items = items.filter(
            f"pmod(xxhash64(item_id, text), {n_passes}) = {pass_index}"
        )
        yield _Matcher(pass_items.toArrow(), window)


def _find_hits(docs: DataFrame, matcher: _Matcher) -> DataFrame:
    hits = map_texts(
        docs.select(document_key(), "text"), matcher, [DOC_KEY], _HITS_SCHEMA
    )
    return materialize(hits.filter("size(hit_spans) > 0").distinct())


def _merge_hits(hits: DataFrame, hits_by_pass: Sequence[DataFrame]) -> DataFrame:
    agg_exprs = (
        expr("flatten(collect_list(hit_spans)) AS _more_spans"),
        expr("flatten(collect_list(item_ids)) AS _more_items"),
    )
    extra_hits = LookupTable(
        reduce(DataFrame.union, hits_by_pass).groupBy(DOC_KEY).agg(*agg_exprs),
        [DOC_KEY],
    )
    merged_cols = {
        "hit_spans": expr(f"coalesce({_MERGE_SPANS_SQL}, hit_spans)"),
        "item_ids": expr("coalesce(concat(item_ids, _more_items), item_ids)"),
    }
    return extra_hits.onto(hits).withColumns(merged_cols)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    keep: Sequence[str] = ("doc_id",),
    bytes_per_pass: int = 8 * 2**20,
) -> DataFrame:
    """Search ``docs`` (``doc_id``, ``text``) for ``benchmark`` items (``item_id``, ``text``).

    A-Z is lowercased, and words are runs of ASCII letters, digits and non-ASCII characters. The
    patterns are each item's n-grams of ``window`` words; a shorter item is a single pattern.

    Returns one row per input row, with the ``keep`` columns plus the following, which replace any
    columns of the same name:

    - ``n_words``: the number of words in the document.
    - ``n_hit``: the number of words covered by a match.
    - ``contaminated``: whether the document has any match.
    - ``hit_spans``: the matched ranges as zero-based, end-exclusive word offsets.
    - ``item_ids``: the distinct ids of the matched items, sorted as strings.

    Null and empty texts have no words, in either table. An item with a null id still matches but is
    omitted from ``item_ids``. Items are deduplicated; duplicate documents each produce a row.

    Document texts are never shuffled. Each pass sends the tasks search tables for about
    ``bytes_per_pass`` of benchmark text, so a larger benchmark takes several passes over ``docs``.
    """
    keep = [name for name in keep if name.lower() not in _OUTPUT_COLUMNS]
    quoted_cols = [f"`{name}`" for name in keep]
    matchers = _build_matchers(benchmark, window, bytes_per_pass)
    keyed_docs = docs.withColumn(DOC_KEY, document_key())
    hits = map_texts(
        keyed_docs, next(matchers), [*keep, DOC_KEY], f"n_words long, {_HITS_SCHEMA}"
    )
    if hits_by_pass := [_find_hits(docs, matcher) for matcher in matchers]:
        hits = _merge_hits(hits, hits_by_pass)
    return hits.selectExpr(
        *quoted_cols,
        "n_words",
        "aggregate(hit_spans, 0L, (sum, span) -> sum + span.end - span.start) AS n_hit",
        "size(hit_spans) > 0 AS contaminated",
        "hit_spans",
        "array_sort(array_distinct(array_compact(item_ids))) AS item_ids",
    )
