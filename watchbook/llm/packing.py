"""Pack token ids into fixed-length sequences using best-fit decreasing (Ding et al., 2024).

Only documents longer than the sequence length are split, into full-length segments plus a
remainder, so no tokens are dropped. Segments are hash-partitioned into shards. Each shard is packed
by a single task, which writes three NumPy files:

``<shard>.ids.npy``
    The token id matrix, one row per sequence, padded with the end-of-text id.
``<shard>.cu_seqlens.npy``
    Cumulative segment lengths for each row, starting at zero and padded with the last value.
``<shard>.resets.npy``
    A per-token bitmask for each row (``numpy.packbits``), set where position ids reset to zero.

The Parquet table ``index`` is written last. It has one row per sequence, listing its documents.
"""

from __future__ import annotations

import io
import math
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, pmod, xxhash64

from watchbook.llm.batches import (
    Batches,
    Columns,
    batch_to_columns,
    group_start_mask,
    group_into_lists,
    map_batches,
    map_groups,
    sizes_to_offsets,
    slice_text_batches,
)
from watchbook.llm.keys import DOC_KEY, document_key
from watchbook.llm.vocabulary import Vocabulary
from watchbook.llm.words import split_at_offsets, encode_utf8
from watchbook.operators.skew import get_task_count
from watchbook.sources import storage

_INDEX = "index"
_ROWS_PER_READ = 128


class CapacityTree:
    """A segment tree over remaining row capacities for O(log n) best-fit lookups.

    Leaf ``n`` stores ``n`` if any row has exactly that much capacity left. Each internal node
    stores the maximum of its subtree.
    """

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._rows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _update(self, remaining: int) -> None:
        node = self._leaves + remaining
        self._largest[node] = remaining if self._rows[remaining] else 0
        while node := node // 2:
            self._largest[node] = max(
                self._largest[2 * node], self._largest[2 * node + 1]
            )

    def put(self, row: int, remaining: int) -> None:
        """Insert a row with the given ``remaining`` capacity."""
        self._rows[remaining].append(row)
        self._update(remaining)

    def take(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit row for ``length`` as (row, remaining capacity), or return None."""
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < length)
        remaining = node - self._leaves
        row = self._rows[remaining].pop()
        self._update(remaining)
        return row, remaining


def best_fit(lengths: Sequence[int], capacity: int) -> np.ndarray:
    """Assign each length, in order, to the fullest row it fits in, adding rows as needed."""
    tree, rows, n_rows = CapacityTree(capacity), [], 0
    for length in lengths:
        row, remaining = tree.take(length) or (n_rows, capacity)
        tree.put(row, remaining - length)
        rows.append(row)
        n_rows = max(n_rows, row + 1)
    return np.array(rows)


def _shard_path(folder: str, shard: int, kind: str) -> str:
    return storage.join(folder, f"{shard:07d}.{kind}.npy")


def _load(folder: str, shard: int, kind: str) -> np.ndarray:
    with storage.open_file(_shard_path(folder, shard, kind)) as source:
        return np.load(io.BytesIO(source.read()))


def _segments(
    batches: Batches, vocabulary: Vocabulary, length: int, dtype: np.dtype
) -> Iterator[Columns]:
    """Tokenize documents and split them into segments of at most ``length`` tokens.

    Duplicate rows are salted with a copy number to spread them across shards.
    """
    encoder, key_counts = None, Counter()
    for batch in slice_text_batches(batches, vocabulary.batch_bytes()):
        encoder = encoder or vocabulary.encoder()
        copy_numbers = []
        for key in batch["key_hash"].to_pylist():
            copy_numbers.append(key_counts[key])
            key_counts[key] += 1
        encoded = encoder.encode(batch["text"])
        doc_ends = np.cumsum(pc.list_value_length(encoded))
        ids = np.insert(
            encoded.flatten().to_numpy().astype(dtype), doc_ends, encoder.end_of_text
        )
        doc_lengths = np.diff(doc_ends, prepend=0) + 1
        n_segments = -(-doc_lengths // length)
        doc_indices = np.repeat(np.arange(len(batch)), n_segments)
        offsets = (
            np.arange(len(doc_indices)) - sizes_to_offsets(n_segments)[doc_indices]
        ) * length
        boundaries = np.append(
            sizes_to_offsets(doc_lengths)[doc_indices] + offsets, len(ids)
        )
        yield {
            **batch_to_columns(batch.drop_columns("text").take(doc_indices)),
            "copy": np.array(copy_numbers)[doc_indices],
            "offset": offsets,
            "ids": split_at_offsets(ids, boundaries * dtype.itemsize),
        }


def _write_shard(
    segments: pa.RecordBatch, folder: str, length: int, dtype: np.dtype, padding: int
) -> Columns:
    shard = segments["shard"][0].as_py()
    hashes = segments["draw"].to_numpy()
    sizes = pc.binary_length(segments["ids"]).to_numpy() // dtype.itemsize
    longest_first = np.lexsort((hashes, -sizes))
    rows = best_fit(sizes[longest_first].tolist(), length)
    n_rows = rows.max() + 1
    # Packing orders rows by their longest segment, so shuffle them to avoid biasing training.
    rows = np.random.default_rng(shard).permutation(n_rows)[rows]
    write_order = longest_first[np.argsort(rows, kind="stable")]
    segments = segments.take(write_order)
    sizes = sizes[write_order]
    rows = np.sort(rows)

    row_starts = np.searchsorted(rows, np.arange(n_rows + 1))
    index_in_row = np.arange(len(rows)) - row_starts[rows]
    cu_seqlens = np.zeros((n_rows, index_in_row.max() + 2), np.int32)
    cu_seqlens[rows, index_in_row + 1] = sizes
    cu_seqlens = cu_seqlens.cumsum(axis=1, dtype=np.int32)
    ids = np.full((n_rows, length), padding, dtype)
    ids[np.arange(length) < cu_seqlens[:, -1:]] = np.frombuffer(
        encode_utf8(segments["ids"])[0], dtype
    )
    resets = np.zeros((n_rows, length + 1), bool)
    np.put_along_axis(resets, cu_seqlens, True, axis=1)

    matrices = {
        "ids": ids,
        "cu_seqlens": cu_seqlens,
        "resets": np.packbits(resets[:, :-1], axis=1),
    }
    for kind, matrix in matrices.items():
        with storage.create_file(_shard_path(folder, shard, kind)) as sink:
            np.lib.format.write_array(sink, matrix)

    is_used = np.arange(cu_seqlens.shape[1]) <= np.diff(row_starts)[:, None]
    return {
        "shard": np.full(n_rows, shard),
        "row": np.arange(n_rows),
        "n_tokens": cu_seqlens[:, -1],
        "cu_seqlens": group_into_lists(
            pa.array(cu_seqlens[is_used]), is_used.nonzero()[0], n_rows
        ),
        "doc_ids": group_into_lists(segments["doc_id"], rows, n_rows),
        "doc_offsets": group_into_lists(segments["offset"], rows, n_rows),
    }


def _with_token_ids(batches: Batches, folder: str) -> Iterator[Columns]:
    for batch in batches:
        page_starts = np.flatnonzero(group_start_mask(batch, ["shard", "page"]))
        for rows in (batch[a:b] for a, b in pairwise([*page_starts, len(batch)])):
            with storage.open_file(
                _shard_path(folder, rows["shard"][0].as_py(), "ids")
            ) as source:
                np.lib.format.read_magic(source)
                (_, length), _, dtype = np.lib.format.read_array_header_1_0(source)
                row_bytes = length * dtype.itemsize
                offset = source.tell() + rows["row"][0].as_py() * row_bytes
                ids = source.read_at(len(rows) * row_bytes, offset)
            yield {
                **batch_to_columns(rows),
                "input_ids": split_at_offsets(
                    ids, np.arange(len(rows) + 1) * row_bytes
                ),
            }


@dataclass(frozen=True)
class PackedCorpus:
    """Reader for the output of :func:`pack_documents` at the URI ``folder``."""

    folder: str

    def index(self, spark: SparkSession) -> DataFrame:
        """Read the sequence index, keyed by ``shard`` and ``row``.

        Each row has ``n_tokens``, ``cu_seqlens``, the source document of each segment
        (``doc_ids``) and the segment's token offset within that document (``doc_offsets``).
        """
        return spark.read.parquet(storage.join(self.folder, _INDEX))

    def sequences(self, spark: SparkSession) -> DataFrame:
        """Return the index with each sequence's tokens as ``input_ids`` (little-endian bytes)."""
        index_df = self.index(spark)
        partitioned_df = (
            index_df.withColumn("page", expr(f"row DIV {_ROWS_PER_READ}"))
            .repartition(get_task_count(index_df), "shard", "page")
            .sortWithinPartitions("shard", "row")
        )
        read_token_ids = partial(_with_token_ids, folder=self.folder)
        return map_batches(
            partitioned_df, read_token_ids, index_df.columns, "input_ids binary"
        )

    def shard(self, number: int) -> dict[str, np.ndarray]:
        """Load one shard's ``input_ids``, ``cu_seqlens`` and ``position_ids`` for training."""
        ids = _load(self.folder, number, "ids")
        positions = np.arange(ids.shape[1], dtype=np.int32)
        resets = np.unpackbits(
            _load(self.folder, number, "resets"), axis=1, count=len(positions)
        )
        return {
            "input_ids": ids,
            "cu_seqlens": _load(self.folder, number, "cu_seqlens"),
            "position_ids": positions
            - np.maximum.accumulate(positions * resets, axis=1),
        }


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    folder: str,
    length: int = 2048,
    shard_bytes: int = 16 * 2**20,
) -> PackedCorpus:
    """Tokenize and pack ``docs`` (``doc_id``, ``text``), writing to a new or empty ``folder``.

    The end-of-text id is appended to every document, so null or empty text yields only that token.
    Rows with null ids and duplicate rows are packed as usual, and other columns are ignored. Ties
    in segment length are broken by hash, so reruns produce byte-identical output. Token ids are
    stored as uint16 if the vocabulary fits and uint32 otherwise. Each shard covers about
    ``shard_bytes`` of input text.
    """
    folder = storage.qualify_path(docs.sparkSession, folder)
    encoder = vocabulary.encoder()
    if encoder.end_of_text is None:
        raise ValueError("the vocabulary has no token that ends a text")
    if storage.list_folder(folder):
        raise FileExistsError(f"{folder} is not empty")
    layout = {
        "length": length,
        "dtype": np.dtype("<u2" if encoder.size <= 2**16 else "<u4"),
    }

    # Add a fixed overhead per document, since even empty documents use memory in a shard.
    n_bytes = docs.selectExpr("sum(nvl(octet_length(text), 0) + 64L)").first()[0] or 1
    n_shards = math.ceil(n_bytes / shard_bytes)
    keyed_df = docs.select("doc_id", "text", document_key())
    keyed_df = keyed_df.select("doc_id", "text", xxhash64(DOC_KEY).alias("key_hash"))
    segment_docs = partial(_segments, vocabulary=vocabulary, **layout)
    segments = (
        map_batches(
            keyed_df,
            segment_docs,
            ["doc_id", "key_hash"],
            "copy long, offset long, ids binary",
        )
        .selectExpr(
            "doc_id", "offset", "ids", "xxhash64(key_hash, copy, offset) AS draw"
        )
        .withColumn("shard", pmod("draw", lit(n_shards)).cast("int"))
        # Shards are equally sized, so round-robin assignment balances tasks better than hashing.
        .repartitionById(get_task_count(docs), "shard")
    )
    index_schema = (
        "shard int, row int, n_tokens int, cu_seqlens array<int>,"
        f" doc_ids array<{docs.schema['doc_id'].dataType.simpleString()}>, doc_offsets array<long>"
    )
    write_shard = partial(
        _write_shard, folder=folder, padding=encoder.end_of_text, **layout
    )
    map_groups(segments, "shard", write_shard, [], index_schema).write.parquet(
        storage.join(folder, _INDEX)
    )
    return PackedCorpus(folder)
