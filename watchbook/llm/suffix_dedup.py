"""Exact substring deduplication with a word-level sparse suffix array.

A *window* is a sequence of ``min_words`` words, and its *seeds* are the shorter n-grams within it.
The seed with the smallest hash is the window's minimiser. Equal windows have the same minimiser at
the same offset, so only suffixes that start at a minimiser are kept, about one in sixteen. Of
those, only the ones with a repeated seed are shuffled, each with enough context on either side to
cover its windows.

Spark sorts these suffixes. The longest common prefix of adjacent suffixes gives the length of a
match to the right, and the same comparison on the reversed preceding text gives its length to the
left. Suffixes that match for ``j`` words to the left and ``min_words - j`` to the right share a
window, and overlapping windows are merged into passages of any length. The result is identical to
an all-pairs comparison of windows.

The suffixes of a hot seed are sorted in slices of bounded size. Each slice emits the 128-bit
digests of its distinct windows, which are used to resolve matches across slices.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    get,
    isnull,
    lead,
    lit,
    nvl,
    pmod,
    struct,
    when,
    xxhash64,
)

from watchbook.llm.batches import (
    Batches,
    Columns,
    batch_to_columns,
    group_start_mask,
    map_batches,
    sizes_to_offsets,
    slice_text_batches,
    rebatch_by_group,
)
from watchbook.llm.keys import DOC_KEY, document_key
from watchbook.llm.words import SPANS_TYPE, TokenizedBatch, split_at_offsets, splitmix64
from watchbook.operators.skew import salted_join
from watchbook.workspace import materialize, scratch_table

_BUCKET_KEY = ["seed", "slice"]
_SUFFIXES_SCHEMA = (
    "seed long, n_slices long, before binary, suffix binary, starts array<int>"
)
_MATCHES_SCHEMA = "start int, end int, is_later boolean, digest binary"


def _hash_words(words: TokenizedBatch) -> np.ndarray:
    """Hash each word's length and its first and last eight bytes.

    Collisions are safe: hashes only select candidates, and matching compares the actual words.
    """
    sizes = words.ends - words.starts
    heads = words.eight_bytes(words.starts, sizes)
    tails = words.eight_bytes(np.maximum(words.ends - 8, words.starts), sizes)
    return splitmix64(splitmix64(heads + sizes.view(np.uint64)) ^ tails)


def _common_prefix_lengths(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's word count and its common prefix length, in words, with the previous."""
    words = TokenizedBatch(texts)
    word_ids = np.full((len(texts), words.counts.max() + 1), -1, np.int32)
    word_ids[np.arange(word_ids.shape[1]) < words.counts[:, None]] = words.ids()
    matches_previous = (word_ids[1:] == word_ids[:-1]) & (word_ids[1:] >= 0)
    return words.counts, np.append(0, matches_previous.argmin(axis=1))


@dataclass(frozen=True)
class _SparseSuffixes:
    """Executor-side suffix array steps for windows of ``min_words`` and seeds of ``seed_words``."""

    min_words: int
    seed_words: int

    def minimisers(
        self, words: TokenizedBatch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return each minimiser's hash and position, and the start and end of its windows."""
        windows = words.windows(self.min_words)
        hashes = _hash_words(words)
        seeds = hashes[: max(len(hashes) - self.seed_words + 1, 0)].copy()
        for step in range(1, self.seed_words):
            seeds *= np.uint64(0x9E3779B97F4A7C15)
            seeds += hashes[step : step + len(seeds)]
        # Pack the position into the low 32 bits so that ties go to the leftmost seed.
        position_mask = np.uint64(2**32 - 1)
        minima = splitmix64(seeds) & ~position_mask | np.arange(
            len(seeds), dtype=np.uint64
        )
        width = 1
        n_seeds = self.min_words - self.seed_words + 1
        while step := min(width, n_seeds - width):
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        positions = (minima[windows] & position_mask).view(np.int64)
        first = np.flatnonzero(np.diff(positions, prepend=-1))
        last = np.flatnonzero(np.diff(positions, append=-1))
        ends = windows[last] + self.min_words
        return (
            seeds[positions[first]].view(np.int64),
            positions[first],
            windows[first],
            ends,
        )

    def seeds(self, batches: Batches) -> Iterator[Columns]:
        """Count the occurrences of each minimiser per document."""
        for batch in slice_text_batches(batches):
            words = TokenizedBatch(batch["text"])
            seeds, positions, _, _ = self.minimisers(words)
            occurrences = pa.table({"owner": words.owners[positions], "seed": seeds})
            grouped = occurrences.group_by(["owner", "seed"], use_threads=False)
            doc_indices, seeds, counts = map(
                np.asarray, grouped.aggregate([([], "count_all")]).columns
            )
            yield {
                DOC_KEY: batch[DOC_KEY].take(doc_indices),
                "seed": seeds,
                "n": counts,
            }

    def suffixes(self, batches: Batches) -> Iterator[Columns]:
        """Yield the suffixes at each document's repeated seeds, grouping equal ones into a row."""
        for batch in slice_text_batches(batches):
            words, repeated = (
                TokenizedBatch(batch["text"]),
                batch["_repeated"].flatten(),
            )
            n_slices = dict(
                zip(*(field.to_numpy().tolist() for field in repeated.flatten()))
            )
            content, offsets = words.spaced()
            seeds, *word_indices = self.minimisers(words)
            is_repeated = np.isin(seeds, repeated.field("seed").to_numpy())
            positions, low, high = (indices[is_repeated] for indices in word_indices)
            doc_indices = words.owners[positions]
            starts_by_suffix = defaultdict(list)
            starts = positions - words.first[doc_indices]
            bounds = offsets[[low, positions, high]]
            for doc_idx, seed, start, a, b, c in zip(
                doc_indices, seeds[is_repeated], starts, *bounds
            ):
                starts_by_suffix[doc_idx, seed, content[a:b], content[b:c]].append(
                    start
                )
            doc_indices, seeds, left_contexts, suffixes = zip(*starts_by_suffix)
            yield {
                DOC_KEY: batch[DOC_KEY].take(np.array(doc_indices)),
                "seed": np.array(seeds),
                "n_slices": [n_slices[seed] for seed in seeds],
                "before": [
                    b" ".join([*reversed(context.split()), b""])
                    for context in left_contexts
                ],
                "suffix": suffixes,
                "starts": list(starts_by_suffix.values()),
            }

    def _window_classes(
        self, rows: pa.RecordBatch
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each left offset, a mask of rows with that window, and equivalence class ids."""
        n_right, right_lcp = _common_prefix_lengths(rows["suffix"])
        right_lcp[group_start_mask(rows, _BUCKET_KEY)] = 0
        left_order = pc.sort_indices(rows["before"]).to_numpy()
        n_left, left_lcp = _common_prefix_lengths(rows["before"].take(left_order))
        left_ranks = np.argsort(left_order)
        for j in range(self.min_words - self.seed_words + 1):
            has_window = (n_left[left_ranks] >= j) & (n_right >= self.min_words - j)
            right_classes = np.cumsum(right_lcp < self.min_words - j)
            yield j, has_window, right_classes << 32 | np.cumsum(left_lcp < j)[
                left_ranks
            ]

    def _compare(
        self, rows: pa.RecordBatch, starts: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Flag, by row and left offset, the windows that exist, occur first, and are shared."""
        sort_columns = pa.RecordBatch.from_struct_array(rows[DOC_KEY]).append_column(
            "start", starts
        )
        sort_keys = [(name, "ascending") for name in sort_columns.schema.names]
        sort_order = pc.sort_indices(sort_columns, sort_keys).to_numpy()
        shape = (3, len(rows), self.min_words - self.seed_words + 1)
        exists, is_first, is_shared = np.zeros(shape, bool)
        for j, has_window, classes in self._window_classes(rows):
            members = sort_order[has_window[sort_order]]
            unique = np.unique_all(classes[members])
            exists[members, j] = True
            is_first[members[unique.indices], j] = True
            is_shared[members, j] = unique.counts[unique.inverse_indices] > 1
        return exists, is_first, is_shared

    def matches(self, batches: Batches) -> Iterator[Columns]:
        """Yield repeated spans from sorted suffixes, flagging occurrences after the first."""
        for rows in rebatch_by_group(batches, _BUCKET_KEY):
            row_indices = pc.list_parent_indices(rows["starts"]).to_numpy()
            positions = rows["starts"].flatten().to_numpy()
            # Compare each row at its first position; its other positions duplicate all its windows.
            is_repeat = np.diff(row_indices, prepend=-1) == 0
            all_indices = row_indices[~is_repeat]
            starts = positions[~is_repeat]
            exists, is_first, is_shared = self._compare(rows, starts)
            is_shared[row_indices[is_repeat]] = exists[row_indices[is_repeat]]

            yield self._spans(rows, all_indices, starts, is_shared, later=False)
            yield self._spans(rows, all_indices, starts, exists & ~is_first, later=True)
            yield self._spans(
                rows, row_indices[is_repeat], positions[is_repeat], exists, later=True
            )
            is_sliced = rows["n_slices"].to_numpy()[:, None] > 1
            yield self._digests(rows, starts, is_first & is_sliced)

    def _spans(
        self,
        rows: pa.RecordBatch,
        row_indices: np.ndarray,
        positions: np.ndarray,
        window_mask: np.ndarray,
        later: bool,
    ) -> Columns:
        """Merge the overlapping windows selected by ``window_mask`` into contiguous spans."""
        has_window = window_mask.any(axis=1)[row_indices]
        row_indices = row_indices[has_window]
        positions = positions[has_window]
        starts = (
            positions
            - (window_mask.shape[1] - 1 - window_mask[:, ::-1].argmax(axis=1))[
                row_indices
            ]
        )
        ends = positions - window_mask.argmax(axis=1)[row_indices] + self.min_words
        is_boundary = np.ones(len(positions) + 1, bool)
        is_boundary[1:-1] = (row_indices[1:] != row_indices[:-1]) | (
            starts[1:] > ends[:-1]
        )
        row_indices = row_indices[is_boundary[:-1]]
        return {
            DOC_KEY: rows[DOC_KEY].take(row_indices),
            "start": starts[is_boundary[:-1]],
            "end": ends[is_boundary[1:]],
            "is_later": np.full(len(row_indices), later),
            "digest": pa.nulls(len(row_indices)),
        }

    def _digests(
        self, rows: pa.RecordBatch, starts: np.ndarray, window_mask: np.ndarray
    ) -> Columns:
        digests = []
        for row in np.flatnonzero(window_mask.any(axis=1)):
            left_context = rows["before"][row].as_py().split()
            context = [*reversed(left_context), *rows["suffix"][row].as_py().split()]
            for start in (
                len(left_context) - np.flatnonzero(window_mask[row])
            ).tolist():
                window = b" ".join(context[start : start + self.min_words])
                digests.append(xxhash.xxh3_128_digest(window))
        row_indices, left_offsets = window_mask.nonzero()
        return {
            DOC_KEY: rows[DOC_KEY].take(row_indices),
            "start": starts[row_indices] - left_offsets,
            "end": starts[row_indices] - left_offsets + self.min_words,
            "is_later": pa.nulls(len(row_indices)),
            "digest": digests,
        }


def _remove_duplicate_spans(batches: Batches) -> Iterator[Columns]:
    for batch in slice_text_batches(batches):
        words = TokenizedBatch(batch["text"])
        starts, ends = words.ranges(batch["_matches"])
        is_later = np.asarray(batch["_matches"].flatten().field("is_later"))
        is_shared = words.covered(starts, ends)
        is_removed = words.covered(starts[is_later], ends[is_later])

        # Remove each span with its trailing whitespace, or leading whitespace at the end of a text.
        starts, ends = words.runs(is_removed)
        doc_indices = words.owners[starts]
        keep_mask = np.ones(len(words.content), bool)
        keep_mask[words.bounds[1:] - 1] = False
        for doc_idx, start, end in zip(doc_indices, starts, ends):
            if end < words.first[doc_idx + 1]:
                keep_mask[words.starts[start] : words.starts[end]] = False
            else:
                low = (
                    words.ends[start - 1]
                    if start > words.first[doc_idx]
                    else words.bounds[doc_idx]
                )
                keep_mask[low : words.bounds[doc_idx + 1]] = False
        sizes = np.add.reduceat(keep_mask, words.bounds[:-1], dtype=np.int64)
        yield {
            **batch_to_columns(batch),
            "n_words": words.counts,
            "n_shared_words": words.count(is_shared),
            "n_removed_words": words.count(is_removed),
            "removed_spans": words.spans(is_removed),
            "text": split_at_offsets(
                np.frombuffer(words.content, np.uint8)[keep_mask],
                sizes_to_offsets(sizes),
            ),
        }


def _find_repeated_seeds(
    keyed: DataFrame, index: _SparseSuffixes, slice_size: int
) -> DataFrame:
    """Return each document's seeds that repeat in the corpus, with the slice count of each."""
    # This is the job's highest row count, and flattening the key struct halves the shuffle size.
    doc_seeds = map_batches(
        keyed.select(DOC_KEY, "text"), index.seeds, [DOC_KEY], "seed long, n int"
    )
    seed_counts = scratch_table(
        doc_seeds.select(f"{DOC_KEY}.doc_id", f"{DOC_KEY}.text_hash", "seed", "n")
    )
    totals = seed_counts.groupBy("seed").agg(F.sum("n").alias("n")).filter("n > 1")
    slice_counts = materialize(
        totals.select("seed", ceil(col("n") / slice_size).alias("n_slices"))
    )
    return (
        salted_join(seed_counts.drop("n"), slice_counts, ["seed"], "inner")
        .groupBy(document_key(nvl("text_hash", lit(0))))
        .agg(collect_set(struct("seed", "n_slices")).alias("_repeated"))
    )


def _resolve_cross_slice_matches(matches: DataFrame) -> DataFrame:
    """Match windows across slices by digest. Each slice emits a digest once, so no key is hot."""
    # Matches without a digest are already resolved; the second key only spreads them to avoid skew.
    by_digest = Window.partitionBy(
        "digest", when(isnull("digest"), struct(DOC_KEY, "start"))
    )
    window_spec = by_digest.orderBy(DOC_KEY, "start")
    is_later = F.row_number().over(window_spec) > 1
    has_next = lead("start").over(window_spec) >= 0
    flagged = matches.withColumns(
        {"is_later": coalesce("is_later", is_later), "has_next": has_next}
    )
    return flagged.filter("digest IS NULL OR is_later OR has_next")


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 50,
    seed_words: int = 19,
    keep: Sequence[str] = ("doc_id",),
    slice_size: int = 256,
) -> DataFrame:
    """Remove repeated passages of at least ``min_words`` from ``docs`` (``doc_id``, ``text``).

    Words are split on ASCII whitespace and compared exactly. The first occurrence is kept, ordered
    by document id (nulls last), then by text hash, then by position in the text.

    Each input row yields the columns in ``keep`` plus the following, which replace any of the same
    name: ``n_words``; ``n_shared_words``, counting words in passages that occur more than once,
    including first occurrences; ``n_removed_words``; ``removed_spans``, as zero-based, end-exclusive
    word ranges; and the remaining ``text``. Null text is treated as empty. Rows with the same id
    and text count as one document, and each gets that document's result. ``seed_words`` and
    ``slice_size`` affect only performance.
    """
    if not 0 < seed_words <= min_words:
        raise ValueError("a seed must have at least one word and fit within a window")
    index = _SparseSuffixes(min_words, seed_words)
    passthrough_cols = [
        f"`{name}`" for name in dict.fromkeys([*keep, "text"]) if name != "doc_id"
    ]
    keyed = docs.select(document_key(), *passthrough_cols)

    repeated = _find_repeated_seeds(keyed, index, slice_size)
    row_number = F.row_number().over(Window.partitionBy(DOC_KEY).orderBy(DOC_KEY))
    candidates = (
        keyed.join(repeated, DOC_KEY)
        .withColumn("_copy", row_number)
        .filter("_copy = 1")
    )
    suffix_array = (
        map_batches(candidates, index.suffixes, [DOC_KEY], _SUFFIXES_SCHEMA)
        .withColumn("slice", pmod(xxhash64(DOC_KEY, get("starts", 0)), "n_slices"))
        .repartition(*_BUCKET_KEY)
        .sortWithinPartitions(*_BUCKET_KEY, "suffix")
    )
    matches = (
        _resolve_cross_slice_matches(
            map_batches(suffix_array, index.matches, [DOC_KEY], _MATCHES_SCHEMA)
        )
        .groupBy(DOC_KEY)
        .agg(collect_list(struct("start", "end", "is_later")).alias("_matches"))
    )
    # Both joins partition the texts the same way, so Spark reuses the shuffle.
    with_matches = keyed.join(matches, DOC_KEY, "left").withColumn(
        "doc_id", col(DOC_KEY)["doc_id"]
    )
    counts_schema = "n_words long, n_shared_words long, n_removed_words long"
    return map_batches(
        with_matches,
        _remove_duplicate_spans,
        keep,
        f"{counts_schema}, removed_spans {SPANS_TYPE}, text string",
    )
