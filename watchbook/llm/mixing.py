"""Weighted mixing of data sources in fixed-size blocks of words.

Each source's documents are concatenated in hash order and split into *blocks*. The output is a
sequence of shards made up of numbered *slots*. For each shard, the number of slots per source is
sampled from a multinomial distribution. A source's n-th slot is mapped to a block index through a
pseudorandom permutation, which changes on every pass (*epoch*), and is then joined to that block.

Mixing operates on word offsets. Texts are shuffled only when requested from :class:`MixResult`.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    asc_nulls_last,
    col,
    collect_list,
    count_if,
    expr,
    floor,
    get,
    least,
    lit,
    spark_partition_id,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from watchbook.llm.batches import (
    Batches,
    Columns,
    map_batches,
    map_groups,
    map_texts,
    sizes_to_offsets,
    slice_text_batches,
)
from watchbook.llm.keys import DOC_KEY, document_key
from watchbook.llm.words import TokenizedBatch, splitmix64
from watchbook.operators.skew import LookupTable, get_task_count
from watchbook.workspace import materialize

_SHARDS_PER_RUN = 64
_FEISTEL_ROUNDS = 6


@dataclass(frozen=True)
class MixResult:
    """The result of :func:`mix_sources`.

    Attributes:
        documents: One row per input row, with its ``source``, ``size`` and ``start`` offset within
            the source.
        sources: One row per ``source``, with ``source_size``, ``weight`` and ``target``.
        blocks: One row per ``shard`` and ``slot``, with ``source``, ``epoch``, ``block`` and
            ``spans``. A span covers words ``[start, end)`` of the document at ``doc_start``.
    """

    documents: DataFrame
    sources: LookupTable
    blocks: DataFrame

    def _spans(self) -> DataFrame:
        return self.blocks.selectExpr(
            "shard", "slot", "source", "epoch", "inline(spans)"
        )

    def usage(self) -> DataFrame:
        """Return each input row's ``size``, source size and target, and words sampled (``taken``)."""
        # An empty document shares its offset with the next one; key it on -1 so it matches no spans.
        join_key = "struct(source, if(size > 0, start, -1) AS at) AS key"
        keyed_docs = self.documents.selectExpr("*", join_key)
        spans_by_doc = self._spans().groupBy(
            expr("struct(source, doc_start AS at) AS key")
        )
        doc_usage = keyed_docs.join(
            spans_by_doc.agg(expr("sum(end - start) AS taken")), "key", "left"
        )
        return self.sources.onto(doc_usage).selectExpr(
            f"{DOC_KEY}.doc_id",
            "size",
            "source_size",
            "target",
            "nvl(taken, 0) AS taken",
            "source",
        )

    def passages(self, docs: DataFrame) -> DataFrame:
        """Return the sampled ``docs`` with all columns, one row per epoch and contiguous word span.

        A document sampled in full within an epoch is unchanged; otherwise ``text`` is the excerpt.
        """
        group_cols = ["source", DOC_KEY, "doc_start", "epoch"]
        window = Window.partitionBy(*group_cols).orderBy("start")
        skipped = col("end") - F.sum(col("end") - col("start")).over(window)
        runs = (
            self._spans().withColumn("skipped", skipped).groupBy(*group_cols, "skipped")
        )
        span_texts = _extract_span_texts(
            docs, runs.agg(F.min("start").alias("start"), F.max("end").alias("end")), []
        )
        return span_texts.select(
            *(col("row")[c].alias(c) if c != "text" else c for c in docs.columns)
        )

    def block_texts(self, docs: DataFrame, separator: str = "\n\n") -> DataFrame:
        """Return the ``text`` of each ``shard`` and ``slot``, joining documents with ``separator``."""
        position_cols = ["shard", "slot", "doc_start"]
        span_texts = _extract_span_texts(
            docs.select("doc_id", "text", "source"), self._spans(), position_cols
        )
        parts = array_sort(collect_list(struct("span.doc_start", "text")))["text"]
        blocks = span_texts.groupBy("span.shard", "span.slot", "row.source")
        return blocks.agg(array_join(parts, separator).alias("text"))


def _slice_texts(batches: Batches) -> Iterator[Columns]:
    """Slice texts by span, keeping trailing whitespace so adjacent slices concatenate losslessly."""
    for batch in slice_text_batches(batches):
        words, doc_indices = (
            TokenizedBatch(batch["text"]),
            pc.list_parent_indices(batch["spans"]).to_numpy(),
        )
        starts, ends = words.ranges(batch["spans"])
        offsets = np.append(words.starts, 0)
        byte_starts = np.where(
            starts == words.first[doc_indices],
            words.bounds[doc_indices],
            offsets[starts],
        )
        byte_ends = np.where(
            ends == words.first[doc_indices + 1],
            words.bounds[doc_indices + 1] - 1,
            offsets[ends],
        )
        yield {
            "row": batch["row"].take(doc_indices),
            "span": batch["spans"].flatten(),
            "text": [
                words.content[start:end] for start, end in zip(byte_starts, byte_ends)
            ],
        }


def _extract_span_texts(
    docs: DataFrame, spans: DataFrame, extra_cols: Sequence[str]
) -> DataFrame:
    """Return each ``span`` with its ``text`` and the document's other columns in ``row``.

    Each document's text is shuffled only once.
    """
    join_key = struct("source", DOC_KEY).alias("key")
    span = struct("start", "end", *extra_cols)
    spans_by_doc = spans.groupBy(join_key).agg(collect_list(span).alias("spans"))
    metadata = struct(*(f"`{name}`" for name in docs.columns if name != "text")).alias(
        "row"
    )
    keyed_docs = docs.select("source", document_key(), metadata, "text").select(
        join_key, "row", "text"
    )
    row_number = F.row_number().over(
        Window.partitionBy("key").orderBy(xxhash64(to_json("row")))
    )
    deduplicated = (
        keyed_docs.join(spans_by_doc, "key")
        .withColumn("copy", row_number)
        .filter("copy = 1")
    )
    schema = deduplicated.select("row", get("spans", 0).alias("span"), "text").schema
    return map_batches(
        deduplicated.select("row", "spans", "text"), _slice_texts, [], schema.toDDL()
    )


def permute(indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through the pseudorandom permutation of ``range(size)`` selected by its key.

    Uses a Feistel network over the next power of four, cycle-walking until the result is in range.
    """
    permuted = indices.astype(np.uint64)
    sizes = sizes.astype(np.uint64)
    half_bits = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    pending = np.arange(len(permuted))
    while len(pending):
        bits, key = half_bits[pending], keys[pending]
        mask = (np.uint64(1) << bits) - np.uint64(1)
        left = permuted[pending] >> bits
        right = permuted[pending] & mask
        for _ in range(_FEISTEL_ROUNDS):
            key = splitmix64(key + np.uint64(1))
            left, right = right, left ^ splitmix64(right ^ key) & mask
        permuted[pending] = left << bits | right
        pending = pending[permuted[pending] >= sizes[pending]]
    return permuted.astype(np.int64)


def sample_capped_counts(
    quotas: np.ndarray, n_slots: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample multinomial counts proportional to ``quotas``, resampling draws that exceed a quota."""
    counts = np.zeros_like(quotas)
    while n_unfilled := n_slots - counts.sum():
        remaining = quotas - counts
        counts += np.minimum(
            rng.multinomial(n_unfilled, remaining / remaining.sum()), remaining
        )
    return counts


def _assign_run_slots(
    portions: pa.RecordBatch, n_shards: int, block_words: int, seed: int
) -> Columns:
    """Assign blocks to the slots in one run of shards, filling each source's quota for the run."""
    portions = portions.sort_by("source")
    run = portions["run"][0].as_py()
    quotas = portions["n_slots"].to_numpy().copy()
    rng = np.random.default_rng([seed, run])
    shard_sizes = np.diff(np.arange(n_shards + 1) * quotas.sum() // n_shards)
    samples = []
    for size in shard_sizes:
        counts = sample_capped_counts(quotas, size, rng)
        quotas -= counts
        samples.append(rng.permutation(np.repeat(np.arange(len(counts)), counts)))
    source_indices, shards = np.concatenate(samples), np.repeat(
        np.arange(n_shards), shard_sizes
    )
    order = np.argsort(source_indices, kind="stable")
    source_indices, shards = source_indices[order], shards[order]

    size, target_words, first_slot, key = (
        portions[name].to_numpy()[source_indices]
        for name in ("source_size", "wanted", "first", "key")
    )
    slot_indices = (
        first_slot
        + np.arange(len(source_indices))
        - np.searchsorted(source_indices, source_indices)
    )
    epochs, positions = np.divmod(slot_indices, -(-size // block_words))
    # Keep a source's partial final block last, so an incomplete epoch samples only full blocks.
    blocks = positions.copy()
    is_full = positions < size // block_words
    epoch_keys = splitmix64(key.view(np.uint64) ^ epochs.view(np.uint64))
    blocks[is_full] = permute(
        positions[is_full], size[is_full] // block_words, epoch_keys[is_full]
    )
    return {
        "source": portions["source"].take(source_indices),
        "shard": run * n_shards + shards,
        "slot": order - sizes_to_offsets(shard_sizes)[shards],
        "epoch": epochs,
        "block": blocks,
        "n_words": np.minimum(
            target_words - epochs * size - positions * block_words, block_words
        ),
    }


def _assign_slots(
    sources: DataFrame, block_words: int, shard_blocks: int, seed: int
) -> DataFrame:
    """Assign a block to every slot in the mix, sampling runs of shards in parallel.

    Each source's slots are split evenly across the runs up front, so its total is exact.
    """

    def block_count_sql(words_expr: str) -> str:
        return f"({words_expr} + {block_words - 1}) DIV {block_words}"

    full_epoch_blocks = f"(wanted DIV source_size) * ({block_count_sql('source_size')})"
    slot_counts = sources.filter("wanted > 0").selectExpr(
        "source",
        "source_size",
        "wanted",
        f"xxhash64(source, {seed}) AS key",
        f"{full_epoch_blocks} + {block_count_sql('wanted % source_size')} AS total",
    )
    n_shards = math.ceil(
        (slot_counts.agg(F.sum("total")).first()[0] or 1) / shard_blocks
    )
    n_runs = math.ceil(n_shards / _SHARDS_PER_RUN)
    run_quotas = (
        slot_counts.selectExpr("*", f"least(total, {n_runs}) AS n")
        .selectExpr("*", "explode(sequence(0, n - 1)) AS i")
        .selectExpr(
            *slot_counts.columns,
            f"(i * {n_runs} DIV n + pmod(key, {n_runs})) % {n_runs} AS run",
            "i * total DIV n AS first",
            "(i + 1) * total DIV n - first AS n_slots",
        )
    )
    shards_per_run = math.ceil(n_shards / n_runs)
    assign_fn = partial(
        _assign_run_slots, n_shards=shards_per_run, block_words=block_words, seed=seed
    )
    schema = "shard long, slot int, epoch int, block long, n_words long"
    # Repartition explicitly: each run expands a few rows into many, which AQE cannot anticipate.
    repartitioned = run_quotas.repartition(min(n_runs, get_task_count(sources)), "run")
    return map_groups(repartitioned, "run", assign_fn, ["source"], schema)


def _count_words(texts: pa.Array) -> Columns:
    return {"size": TokenizedBatch(texts).counts}


def _assign_word_offsets(docs: DataFrame, seed: int) -> DataFrame:
    """Compute each row's word count (``size``) and word offset within its source (``start``).

    Running totals are computed within hash ranges and then across the range totals, so no task
    processes a whole source. The number of ranges does not affect the order.
    """
    keyed_docs = docs.select(document_key(), "source", "text")
    doc_sizes = map_texts(keyed_docs, _count_words, [DOC_KEY, "source"], "size long")
    range_bits = (4 * get_task_count(docs)).bit_length()
    range_expr = (
        f"struct(source, shiftright(draw, {64 - range_bits}) AS number) AS range"
    )
    bucketed = materialize(doc_sizes).selectExpr(
        "*", f"xxhash64({DOC_KEY}, {seed}) AS draw", range_expr
    )

    def exclusive_cumsum(partition_col: str, *order_cols: str) -> Column:
        window = Window.partitionBy(partition_col).orderBy(*order_cols)
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return F.sum("size").over(running_window) - col("size")

    range_sizes = bucketed.groupBy("range").agg(F.sum("size").alias("size"))
    range_offsets = range_sizes.select(
        "range", exclusive_cumsum("range.source", "range.number").alias("base")
    )
    doc_offsets = bucketed.withColumn(
        "within", exclusive_cumsum("range", "draw", DOC_KEY)
    ).join(range_offsets, "range")
    return materialize(
        doc_offsets.selectExpr(DOC_KEY, "source", "size", "base + within AS start")
    )


def _build_blocks(documents: DataFrame, block_words: int) -> DataFrame:
    block_expr = f"explode(sequence(start DIV {block_words}, (start + size - 1) DIV {block_words}))"
    span_expr = f"""struct(
        start AS doc_start, {DOC_KEY},
        greatest(block * {block_words} - start, 0) AS start,
        least((block + 1) * {block_words} - start, size) AS end)"""
    spans = documents.filter("size > 0").selectExpr("*", f"{block_expr} AS block")
    blocks = spans.groupBy(struct("source", "block").alias("index"))
    return blocks.agg(expr(f"array_sort(collect_list({span_expr})) AS spans"))


def _with_targets(
    sources: DataFrame, total_share: float, max_epochs: float
) -> DataFrame:
    """Add per-source word targets by water-filling.

    Increases the words per unit of weight until the capped targets sum to the budget.
    """
    budget = total_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    cap = col("source_size") * float(max_epochs)
    weight = col("weight")
    scale, prev_n_capped = 0.0, None
    while True:
        is_capped = cap <= weight * scale
        n_capped, capped_words, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            break
        scale = max(scale, (budget - (capped_words or 0)) / uncapped_weight)
        prev_n_capped = n_capped
    target = least(weight * scale, cap)
    target_words = least(F.round(target).cast("long"), floor(cap))
    return sources.withColumns({"target": target, "wanted": target_words})


def mix_sources(
    docs: DataFrame,
    weight_fn: Callable[[DataFrame], DataFrame],
    total_share: float = 1.0,
    max_epochs: float = 2.0,
    block_words: int = 2048,
    shard_blocks: int = 1024,
    seed: int = 0,
) -> MixResult:
    """Mix ``docs`` (``doc_id``, ``text``, ``source``), splitting words on ASCII whitespace.

    ``weight_fn`` receives one row per ``source`` with its ``source_size`` and adds a ``weight``
    column; null or negative weights count as zero. The budget, ``total_share`` times the total word
    count, is allocated by weight. Each target is capped at ``max_epochs`` times the source's size,
    and the excess is redistributed. Each source meets its target to the word: only its last block
    and its last slot can be partial.

    A null source is treated like any other. Null and empty texts have size 0 and are never sampled.
    Rows with null ids and duplicate rows are separate documents, and a long text spans multiple
    blocks. The result depends only on the rows and ``seed``, not on row order, partitioning or
    other columns.
    """
    documents = _assign_word_offsets(docs, seed)
    source_weights = weight_fn(
        documents.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    source_weights = source_weights.selectExpr(
        "source", "source_size", "greatest(double(weight), 0) AS weight"
    )
    sources = LookupTable(
        _with_targets(materialize(source_weights), total_share, max_epochs), ["source"]
    )

    slots = _assign_slots(sources.table, block_words, shard_blocks, seed)
    keyed_slots = slots.withColumn("index", struct("source", "block"))
    end_offset = col("block") * block_words + col("n_words")
    clipped_spans = transform(
        F.filter("spans", lambda span: span["doc_start"] + span["start"] < end_offset),
        lambda span: span.withField(
            "end", least(span["end"], end_offset - span["doc_start"])
        ),
    )
    blocks = keyed_slots.join(_build_blocks(documents, block_words), "index").select(
        "shard", "slot", "source", "epoch", "block", clipped_spans.alias("spans")
    )
    return MixResult(documents, sources, blocks)


def weights_in_turn(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign ``weights`` round-robin to the sources, sorted in code point order with nulls last."""
    order = asc_nulls_last("source")
    partitioned = sources.repartitionByRange(order).withColumn(
        "range", spark_partition_id()
    )
    partitioned = materialize(partitioned)
    counts = dict(partitioned.groupBy("range").count().collect())
    offsets = sizes_to_offsets(
        [counts.get(partition, 0) for partition in range(max(counts, default=0))]
    ).tolist()
    local_index = F.row_number().over(Window.partitionBy("range").orderBy(order)) - 1
    weight_index = (lit(offsets)[col("range")] + local_index) % len(weights)
    return partitioned.withColumn(
        "weight", lit(list(weights))[weight_index.cast("int")]
    ).drop("range")
