"""Exact token counts for texts of any length, by encoding overlapping chunks in parallel.

Near its boundaries, a chunk is encoded differently from the full text. However, a tokenizer splits
text into units (pre-tokens) from left to right without lookbehind, and encodes each independently.
Consider a unit that has the same offsets and ids in two adjacent chunks and is far enough from both
boundaries to be unaffected by them. The left chunk is correct up to that unit, by induction from
the start of the text, and the right chunk is aligned from there on, so the two are merged at the
unit's start. If an overlap contains no such unit, for example inside one very long word, the text
is retried with larger overlaps, ultimately as a single chunk.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from functools import partial

import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    count,
    expr,
    lag,
    lead,
    row_number,
    spark_partition_id,
    struct,
)

from watchbook.llm.batches import (
    Batches,
    Columns,
    batch_to_columns,
    map_batches,
    slice_text_batches,
)
from watchbook.llm.keys import DOC_KEY, document_key
from watchbook.llm.vocabulary import Encoding, Vocabulary
from watchbook.operators.frames import union_all
from watchbook.operators.skew import LookupTable, get_task_count
from watchbook.workspace import materialize

_OVERLAP_GROWTH_FACTOR = 8
_UNITS_TYPE = "array<struct<start: long, end: long, ids: array<int>>>"
_ENCODED_SCHEMA = (
    f"n_tokens long, ids array<int>, head {_UNITS_TYPE}, head_tokens array<int>,"
    f" tail {_UNITS_TYPE}, tail_tokens array<int>"
)


def _encode_full_texts(batches: Batches, vocabulary: Vocabulary) -> Iterator[Columns]:
    encoder = None
    for batch in slice_text_batches(batches, vocabulary.batch_bytes()):
        encoder = encoder or vocabulary.encoder()
        ids = encoder.encode(batch["text"])
        yield {
            **batch_to_columns(batch),
            "n_tokens": pc.list_value_length(ids),
            "ids": ids,
        }


def _split_into_chunks(
    batches: Batches, stride: int, overlap: int
) -> Iterator[Columns]:
    for batch in slice_text_batches(batches):
        texts = batch["text"].to_pylist()
        rows, starts = zip(
            *(
                (row, start)
                for row, text in enumerate(texts)
                for start in range(0, max(len(text) - overlap, 1), stride)
            )
        )
        chunks = [
            texts[row][start : start + stride + overlap]
            for row, start in zip(rows, starts)
        ]
        metadata = batch.drop_columns("text").take(list(rows))
        yield {**batch_to_columns(metadata), "start": starts, "text": chunks}


def _units_within(
    encoding: Encoding, low: int, high: int, chunk_start: int
) -> tuple[list, list[int]]:
    """Return the units in a character range, with full-text offsets, and their first token indices."""
    starts = encoding.unit_starts
    tokens = encoding.unit_tokens
    unit_indices = range(bisect_left(starts, low), bisect_left(starts, high) - 1)
    units = [
        (
            chunk_start + starts[i],
            chunk_start + starts[i + 1],
            encoding.ids[tokens[i] : tokens[i + 1]],
        )
        for i in unit_indices
    ]
    return units, [tokens[i] for i in unit_indices]


def _encode_chunks(
    batches: Batches, vocabulary: Vocabulary, stride: int, overlap: int, with_ids: bool
) -> Iterator[Columns]:
    encoder = None
    for batch in slice_text_batches(batches):
        encoder = encoder or vocabulary.encoder()
        rows = []
        low, high = encoder.reach, overlap - encoder.reach
        for start, text in zip(batch["start"].to_pylist(), batch["text"].to_pylist()):
            encoding = encoder.encode_with_offsets(text)
            head = _units_within(encoding, low, high, start)
            tail = _units_within(encoding, stride + low, stride + high, start)
            rows.append(
                (len(encoding.ids), encoding.ids if with_ids else [], *head, *tail)
            )
        column_names = ("n_tokens", "ids", "head", "head_tokens", "tail", "tail_tokens")
        yield {**batch_to_columns(batch), **dict(zip(column_names, zip(*rows)))}


def _merge_chunks(chunks: DataFrame) -> DataFrame:
    """Merge each document's chunk tokens at shared units, and flag whether all overlaps aligned."""
    chunk_window = Window.partitionBy(DOC_KEY, "start")
    doc_window = Window.partitionBy(DOC_KEY).orderBy("start")
    deduplicated = (
        chunks.withColumn("n_rows", count("*").over(chunk_window))
        .withColumn("copy", row_number().over(chunk_window.orderBy("start")))
        .filter("copy = 1")
    )
    next_head = lead(struct("head", "head_tokens")).over(doc_window)
    shared_unit = "get(array_intersect(tail, next.head), 0)"
    with_boundaries = deduplicated.withColumn("next", next_head).selectExpr(
        "*",
        f"if(next IS NULL, n_tokens, tail_tokens[int(array_position(tail, {shared_unit})) - 1]) AS end",
        f"next.head_tokens[int(array_position(next.head, {shared_unit})) - 1] AS resume",
    )
    token_ranges = with_boundaries.withColumn(
        "begin", lag("resume", 1, 0).over(doc_window)
    )
    trimmed_ids = "slice(ids, begin + 1, int(end - begin)) AS ids"
    return token_ranges.groupBy(DOC_KEY, "n_bytes", "n_rows").agg(
        expr("bool_and(end IS NOT NULL) AS is_aligned"),
        expr("sum(end - begin) AS n_tokens"),
        expr(
            f"flatten(array_sort(collect_list(struct(start, {trimmed_ids}))).ids) AS ids"
        ),
    )


def count_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    chunk_chars: int = 32_768,
    overlap_chars: int = 256,
    with_ids: bool = False,
) -> DataFrame:
    """Return ``n_bytes`` and ``n_tokens`` for each row of ``docs`` (``doc_id``, ``text``).

    Regardless of chunk size, the count matches the tokenizer library's on the full text, without
    BOS or EOS tokens. ``with_ids`` also returns the token ``ids``. Null text is treated as empty.
    Duplicate rows and rows with null ids are preserved, and other columns are ignored. Texts that
    fit in one chunk are encoded without a shuffle; only the chunks of longer texts are shuffled.
    """
    if not 0 < overlap_chars <= chunk_chars:
        raise ValueError("the overlap must be positive and no longer than a chunk")
    output_cols = ["n_bytes", "n_tokens", *["ids"] * with_ids]
    texts = docs.selectExpr(
        "doc_id", "text", "bigint(nvl(octet_length(text), 0)) AS n_bytes"
    )
    fits_in_chunk = expr(
        f"n_bytes <= {chunk_chars} OR length(text) <= {chunk_chars + overlap_chars}"
    )
    encode = partial(_encode_full_texts, vocabulary=vocabulary)
    tokens_schema = "n_tokens long" + ", ids array<int>" * with_ids
    results = [
        map_batches(
            texts.filter(fits_in_chunk), encode, ["doc_id", "n_bytes"], tokens_schema
        )
    ]

    pending = long_docs = texts.filter(~fits_in_chunk).select(
        document_key(), "n_bytes", "text"
    )
    while True:
        chunk_params = {
            "stride": max(chunk_chars, overlap_chars),
            "overlap": overlap_chars,
        }
        split = partial(_split_into_chunks, **chunk_params)
        encode = partial(
            _encode_chunks, vocabulary=vocabulary, with_ids=with_ids, **chunk_params
        )
        chunks = map_batches(
            pending, split, [DOC_KEY, "n_bytes"], "start long, text string"
        )
        repartitioned = chunks.repartition(
            get_task_count(docs), DOC_KEY, "start", spark_partition_id()
        )
        encoded = map_batches(
            repartitioned, encode, [DOC_KEY, "n_bytes", "start"], _ENCODED_SCHEMA
        )
        merged = materialize(_merge_chunks(encoded))
        exploded_doc_id = (
            f"explode(array_repeat({DOC_KEY}.doc_id, int(n_rows))) AS doc_id"
        )
        results.append(
            merged.filter("is_aligned").selectExpr(exploded_doc_id, *output_cols)
        )
        unaligned = LookupTable(
            merged.filter("NOT is_aligned").select(DOC_KEY), [DOC_KEY]
        )
        if unaligned.is_empty():
            return union_all(results)
        pending = unaligned.onto(long_docs, "left_semi")
        overlap_chars = _OVERLAP_GROWTH_FACTOR * overlap_chars
